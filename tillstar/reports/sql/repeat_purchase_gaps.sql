WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id, product_id ORDER BY sale_date)
        AS days
    FROM (SELECT DISTINCT customer_id, product_id, sale_date FROM fact_sales
          WHERE customer_id <> 0 AND product_id <> 0))
SELECT product_id, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gaps,
    avg(days) AS mean_days, median(days)::DOUBLE AS median_days, max(days)::INT AS max_days
FROM gaps WHERE days IS NOT NULL GROUP BY product_id
