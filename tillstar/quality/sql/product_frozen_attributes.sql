WITH {{operators/message_records}},
latest AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY n DESC)
SELECT product_id, attribute, stored_value, sent_value
FROM dim_product JOIN latest USING (product_id), LATERAL (VALUES
    ('color', color, product_color),
    ('size', size, product_size),
    ('material', material, product_material),
    ('reviews', reviews::TEXT, product_reviews::TEXT),
    ('release_date', release_date::TEXT, product_release_date::TEXT),
    ('expiry_date', expiry_date::TEXT, product_expiry_date::TEXT)
) frozen(attribute, stored_value, sent_value)
WHERE stored_value IS DISTINCT FROM sent_value
