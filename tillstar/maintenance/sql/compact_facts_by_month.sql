-- The number of files is left out.
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS facts,
    sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(22, 2) AS revenue,
    min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id
FROM fact_sales GROUP BY sale_month
