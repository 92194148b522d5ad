WITH {{operators/message_records}}, {{operators/sent_dimensions}},
all_sales AS (
    SELECT customer_id, total_price FROM fact_sales
    UNION ALL SELECT customer_id, total_price FROM sales)
SELECT (row_number() OVER (ORDER BY sum(total_price) DESC, country NULLS LAST))::INT AS place,
    country, count(*) AS sales, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM all_sales JOIN ({{plans/merged_customers}}) USING (customer_id)
GROUP BY country
