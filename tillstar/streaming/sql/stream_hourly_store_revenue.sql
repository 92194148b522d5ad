WITH {{operators/message_records}}
SELECT date_trunc('hour', msg_ts) AS hour_start, store_name, count(*) AS sales,
    sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM sales GROUP BY hour_start, store_name
