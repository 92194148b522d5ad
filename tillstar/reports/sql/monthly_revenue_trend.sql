WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date),
                                  INTERVAL 1 MONTH))::DATE AS sale_month
    FROM fact_sales),
months AS (
    SELECT sale_month, count(sale_id) AS sales, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue,
        count(DISTINCT nullif(customer_id, 0)) AS customers
    FROM calendar LEFT JOIN fact_sales ON date_trunc('month', sale_date) = sale_month
    GROUP BY sale_month)
SELECT *, revenue::DOUBLE / nullif(lag(revenue, 1) OVER (ORDER BY sale_month), 0) AS month_ratio,
    revenue::DOUBLE / nullif(lag(revenue, 12) OVER (ORDER BY sale_month), 0) AS year_ratio
FROM months
