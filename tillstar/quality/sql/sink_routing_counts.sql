WITH {{operators/message_records}},
offers(table_name, key, valid) AS (
    SELECT 'dim_customer', nullif(sale_customer_id, 0)::TEXT, true FROM records
    UNION ALL SELECT 'dim_seller', nullif(sale_seller_id, 0)::TEXT, true FROM records
    UNION ALL SELECT 'dim_product', nullif(sale_product_id, 0)::TEXT, is_product FROM records
    UNION ALL SELECT 'dim_store', nullif(store_name, ''), true FROM records
    UNION ALL SELECT 'dim_supplier', nullif(supplier_name, ''), true FROM records
    UNION ALL SELECT 'fact_sales', nullif(id, 0)::TEXT, is_sale FROM records)
SELECT table_name,
    (SELECT count(*) FROM sale_messages) - count(valid) AS dropped,
    count(valid) - count(key) AS skipped,
    count(key) FILTER (NOT valid) AS quarantined,
    count(key) FILTER (valid) AS written,
    count(DISTINCT key) FILTER (valid) AS distinct_keys
FROM unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier',
             'fact_sales']) names(table_name)
LEFT JOIN offers USING (table_name)
GROUP BY table_name
