WITH {{operators/message_records}}, {{operators/sent_dimensions}},
credited AS (
    SELECT customer_country AS sold, c.country AS latest, total_price,
        unnest(list_distinct([customer_country, c.country])) AS country
    FROM sales JOIN sent_customer c USING (customer_id))
SELECT country,
    sum(if(sold = country, total_price, 0))::DECIMAL(22, 2) AS revenue_as_sold,
    sum(if(latest = country, total_price, 0))::DECIMAL(22, 2) AS revenue_latest,
    count(*) FILTER (sold <> country) AS sales_moved_in,
    count(*) FILTER (latest <> country) AS sales_moved_out
FROM credited GROUP BY country
