WITH {{operators/archived_records}},
traced AS (
    SELECT DISTINCT ON (sale_id) sale_id, store_id, supplier_id, store_name, supplier_name
    FROM fact_sales JOIN sales
        USING (source_sale_id, sale_date, customer_id, seller_id, product_id, quantity, total_price)
    ORDER BY n DESC)
SELECT sale_id, coalesce(f.store_id, t.store_id) AS store_id,
    coalesce(f.supplier_id, u.supplier_id) AS supplier_id,
    f.store_id IS NULL AND t.store_id IS NOT NULL AS store_filled,
    f.supplier_id IS NULL AND u.supplier_id IS NOT NULL AS supplier_filled
FROM traced f
LEFT JOIN dim_store t ON t.name = nullif(store_name, '')
LEFT JOIN dim_supplier u ON u.name = nullif(supplier_name, '')
WHERE store_filled OR supplier_filled
