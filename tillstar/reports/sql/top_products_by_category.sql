SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY sum(total_price) DESC, product_id))::INT
        AS place,
    product_id, name, brand, rating, count(*) AS sales, sum(quantity)::BIGINT AS units,
    sum(total_price)::DECIMAL(22, 2) AS revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY category, product_id, name, brand, rating QUALIFY place <= 10
