WITH tested AS (
    SELECT store_id, product_id, total_price, unnest(['before_release', 'after_expiry']) AS problem,
        unnest([release_date - sale_date, sale_date - expiry_date]) AS days
    FROM fact_sales JOIN dim_product USING (product_id))
SELECT store_id, problem, count(*) AS sales, count(DISTINCT product_id) AS products,
    sum(total_price)::DECIMAL(22, 2) AS revenue, max(days)::INT AS max_days_outside
FROM tested WHERE days > 0 GROUP BY store_id, problem
