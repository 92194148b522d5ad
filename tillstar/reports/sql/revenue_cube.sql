SELECT grouping(sale_year, country, category)::INT AS rolled_up, sale_year, country, category,
    count(*) AS sales, sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT nullif(customer_id, 0)) AS customers
FROM (SELECT *, year(sale_date)::INT AS sale_year FROM fact_sales)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (sale_year, country, category) HAVING count(*) > 0
