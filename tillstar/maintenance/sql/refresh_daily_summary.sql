WITH {{operators/message_records}},
all_sales AS (
    SELECT sale_date, quantity, total_price, false AS is_new FROM fact_sales
    UNION ALL SELECT sale_date, quantity, total_price, true FROM sales)
SELECT sale_date, count(*) AS sales, sum(quantity)::BIGINT AS units,
    sum(total_price)::DECIMAL(22, 2) AS revenue, count(*) FILTER (is_new) AS new_sales,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'unchanged' END AS action
FROM all_sales GROUP BY sale_date
