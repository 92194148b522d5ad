WITH orphans AS (
    SELECT 'customer' AS dimension, customer_id AS key_id, sale_date, total_price
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'seller', seller_id, sale_date, total_price
    FROM fact_sales ANTI JOIN dim_seller USING (seller_id)
    UNION ALL SELECT 'product', product_id, sale_date, total_price
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'store', store_id, sale_date, total_price
    FROM fact_sales ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT 'supplier', supplier_id, sale_date, total_price
    FROM fact_sales ANTI JOIN dim_supplier USING (supplier_id))
SELECT dimension, key_id,
    CASE WHEN key_id IS NULL THEN 'null' WHEN key_id = 0 THEN 'absent' ELSE 'unknown' END AS kind,
    count(*) AS facts, sum(total_price)::DECIMAL(22, 2) AS revenue, min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM orphans GROUP BY dimension, key_id
