-- From `cells`, defines the typed `records`, and of those the valid `sales` and `products`.
{{operators/typed_cells}},
records AS MATERIALIZED (
    SELECT *,
        id <> 0 AND sale_date IS NOT NULL AND sale_quantity >= 0
            AND coalesce(sale_total_price >= 0, false) AS is_sale,
        sale_product_id <> 0
            AND product_price + product_weight + product_rating IS NOT NULL AS is_product
    FROM (
        SELECT COLUMNS('^(n|msg_.*|source_file|row_no)$'),
            coalesce(COLUMNS(lambda c: regexp_matches(c, '^(customer|seller|product|store|supplier)')
                AND NOT regexp_matches(c, '_(age|quantity|reviews|price|weight|rating|date)$')), '')
        FROM cells)
    JOIN typed USING (n)),
sales AS (
    SELECT *, id AS source_sale_id, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
        sale_product_id AS product_id, sale_quantity AS quantity, sale_total_price AS total_price
    FROM records WHERE is_sale),
products AS (SELECT *, sale_product_id AS product_id FROM records WHERE is_product)
