WITH {{operators/message_records}},
flagged AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY customer_id ORDER BY n) + INTERVAL 30 MINUTE
        AS opens
    FROM sales WHERE customer_id <> 0),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY n) AS visit
    FROM flagged)
SELECT customer_id, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS sales,
    count(DISTINCT nullif(product_id, 0)) AS products, sum(total_price)::DECIMAL(22, 2) AS revenue
FROM numbered GROUP BY customer_id, visit
