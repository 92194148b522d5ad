-- Defines `lines`, one row per basket and product, and `pairs`, both ways, with shared baskets.
lines AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
    FROM fact_sales WHERE customer_id <> 0 AND product_id <> 0 AND store_id IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS baskets
    FROM lines a JOIN lines b ON a.basket = b.basket AND a.product_id <> b.product_id GROUP BY ALL)
