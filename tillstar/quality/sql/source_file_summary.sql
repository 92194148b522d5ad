WITH {{operators/message_records}}
SELECT _source_file AS source_file, count(*) AS messages, count(r.n) AS accepted,
    count(*) FILTER (is_sale) AS facts,
    coalesce(sum(r.sale_total_price) FILTER (is_sale), 0)::DECIMAL(22, 2) AS revenue,
    min(v.msg_ts) AS first_sent, max(v.msg_ts) AS last_sent
FROM verdicts v LEFT JOIN records r ON v.n = r.n
GROUP BY _source_file
