WITH {{operators/export_records}}, {{operators/sent_dimensions}}
SELECT (row_number() OVER (ORDER BY sum(total_price) DESC, country))::INT AS place, country,
    count(*) AS sales, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM sales JOIN sent_customer USING (customer_id)
GROUP BY country QUALIFY place <= 10
