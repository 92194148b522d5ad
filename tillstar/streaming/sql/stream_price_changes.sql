WITH {{operators/message_records}}
SELECT msg_partition, msg_offset, msg_ts, product_id,
    lag(product_price) OVER (PARTITION BY product_id ORDER BY n) AS old_price,
    product_price AS new_price
FROM products QUALIFY old_price <> new_price
