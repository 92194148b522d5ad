-- From `inputs` and `entries`, defines `verdicts`: every input with its cells and `missing_keys`.
wide AS (
    SELECT * FROM inputs
    LEFT JOIN (PIVOT entries ON key IN ({{operators/record_fields}}, '_source_file')
               USING first(value) GROUP BY n) USING (n)),
verdicts AS MATERIALIZED (
    SELECT *,
        list_sort([name FOR name IN [{{operators/record_fields}}]
            IF NOT list_contains(keys, name) AND name NOT LIKE '%date' AND name NOT LIKE 'sale%id'
            AND (name NOT LIKE 'customer%' OR sale_customer_id IS NOT NULL)
            AND (name NOT LIKE 'seller%' OR sale_seller_id IS NOT NULL)
            AND (name NOT LIKE 'product%' OR sale_product_id IS NOT NULL)]) AS missing_keys
    FROM wide)
