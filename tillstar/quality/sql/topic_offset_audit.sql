WITH timed AS (
    SELECT *, epoch_us(max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
        - epoch_us(msg_ts) AS lateness
    FROM sale_messages)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) - count(msg_key) AS null_keys, count(*) FILTER (lateness > 0) AS late_messages,
    max(lateness) // 1000 AS max_lateness_ms
FROM timed GROUP BY msg_partition
