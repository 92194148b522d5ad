WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales WHERE customer_id <> 0),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
