WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sale_quarter ORDER BY revenue DESC) AS revenue_rank
    FROM (SELECT date_trunc('quarter', sale_date)::DATE AS sale_quarter, seller_id, last_name, country,
              count(*) AS sales, sum(total_price)::DECIMAL(22, 2) AS revenue
          FROM fact_sales JOIN dim_seller USING (seller_id) GROUP BY ALL))
SELECT now.*, earlier.revenue_rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier
    ON earlier.seller_id = now.seller_id AND earlier.sale_quarter + INTERVAL 3 MONTH = now.sale_quarter
