WITH buyers AS (
    SELECT customer_id,
        ((SELECT max(sale_date) FROM fact_sales) - max(sale_date))::INT AS recency_days,
        count(DISTINCT sale_date) AS purchase_days, sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
