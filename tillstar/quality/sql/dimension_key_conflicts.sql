WITH {{operators/archived_records}},
raw AS (SELECT n, source_file, coalesce(COLUMNS('^(customer|seller|product|store|supplier)_'), '')
        FROM cells),
keyed AS (SELECT raw.*, sale_customer_id, sale_seller_id, sale_product_id FROM raw JOIN typed USING (n)),
offers(dimension, key_value, variant, source_file) AS (
    SELECT 'customer', nullif(sale_customer_id, 0)::TEXT, [*COLUMNS('^customer_')], source_file
    FROM keyed
    UNION ALL SELECT 'seller', nullif(sale_seller_id, 0)::TEXT, [*COLUMNS('^seller_')], source_file
    FROM keyed
    UNION ALL SELECT 'product', nullif(sale_product_id, 0)::TEXT, [*COLUMNS('^product_')], source_file
    FROM keyed
    UNION ALL SELECT 'store', nullif(store_name, ''), [*COLUMNS('^store_')], source_file FROM keyed
    UNION ALL SELECT 'supplier', nullif(supplier_name, ''), [*COLUMNS('^supplier_')], source_file
    FROM keyed)
SELECT dimension, key_value, count(*) AS records, count(DISTINCT variant) AS variants,
    count(DISTINCT source_file) AS files
FROM offers WHERE key_value IS NOT NULL GROUP BY dimension, key_value HAVING variants > 1
