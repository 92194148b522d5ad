WITH days AS (
    SELECT store_id, sale_date, sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM fact_sales WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT *,
    (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 6 DAY PRECEDING))
        ::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 27 DAY PRECEDING))
        ::DECIMAL(22, 2) AS revenue_28d,
    (sum(revenue) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date))
        ::DECIMAL(22, 2) AS revenue_ytd
FROM days
