SELECT (row_number() OVER (ORDER BY sum(total_price) DESC, country NULLS LAST))::INT AS place,
    country, count(*) AS sales, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY country QUALIFY place <= 10
