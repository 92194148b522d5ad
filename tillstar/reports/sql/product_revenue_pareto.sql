WITH earned AS (
    SELECT product_id, coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM dim_product LEFT JOIN fact_sales USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS place, revenue,
        (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue
    FROM earned WINDOW best_first AS (ORDER BY revenue DESC, product_id))
SELECT *, CASE WHEN (cumulative_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
               WHEN (cumulative_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
               ELSE 'C' END AS revenue_class
FROM ranked
