WITH {{operators/message_records}}
SELECT time_bucket(INTERVAL 15 MINUTE, i.msg_ts) - to_minutes(15 * back) AS window_start,
    count(*) AS messages, count(*) - count(r.n) AS dropped,
    count(*) FILTER ((id <> 0 AND NOT is_sale) OR (sale_product_id <> 0 AND NOT is_product))
        AS quarantined,
    (dropped + quarantined) / messages AS reject_rate
FROM range(4) quarters(back), inputs i LEFT JOIN records r ON r.n = i.n
GROUP BY window_start
