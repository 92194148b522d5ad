WITH {{operators/message_records}}
SELECT msg_partition, msg_offset, s.customer_id, product_id, quantity, total_price,
    c.customer_id IS NOT NULL AS known_customer, c.country AS customer_country, category,
    price AS list_price, store_id, (quantity * price::DECIMAL(22, 2) - total_price)::DECIMAL(22, 2)
        AS discount
FROM sales s
LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store t ON t.name = nullif(store_name, '')
