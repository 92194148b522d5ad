WITH {{plans/star_tables}},
sent AS MATERIALIZED (WITH {{operators/message_records}} FROM records),
offences AS (
    SELECT n, 'fact_sales' AS table_name FROM sent WHERE id <> 0 AND NOT is_sale
    UNION ALL SELECT n, 'dim_product' FROM sent WHERE sale_product_id <> 0 AND NOT is_product),
attempts(attempt, committed) AS (
    SELECT 1, NOT EXISTS (FROM offences) UNION ALL SELECT 2, true WHERE EXISTS (FROM offences)),
states AS (
    SELECT false AS committed, *
    FROM (WITH applied AS (FROM sent WHERE false) FROM ({{plans/star_after}}))
    UNION ALL SELECT true, *
    FROM (WITH applied AS (FROM sent ANTI JOIN offences USING (n)) FROM ({{plans/star_after}})))
SELECT attempt, table_name, committed,
    (SELECT count(*) FROM offences o WHERE o.table_name = t.table_name AND NOT committed)
        AS violations,
    count(key) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS control_total
FROM attempts CROSS JOIN star_tables t LEFT JOIN states USING (committed, table_name)
GROUP BY attempt, t.table_name, committed
