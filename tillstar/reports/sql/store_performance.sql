WITH stores AS (
    SELECT store_id, name, city, country, count(sale_id) AS sales,
        coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue,
        count(DISTINCT nullif(customer_id, 0)) AS customers
    FROM dim_store LEFT JOIN fact_sales USING (store_id) GROUP BY ALL)
SELECT *, revenue::DOUBLE / nullif(sales, 0) AS average_sale,
    rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS country_rank
FROM stores
