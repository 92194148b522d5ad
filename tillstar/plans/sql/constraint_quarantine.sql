WITH {{operators/message_records}}
SELECT r.msg_partition, r.msg_offset, rule, target_table, raw_value
FROM records r JOIN cells raw USING (n), LATERAL (VALUES
    ('date_missing', 'fact_sales', raw.sale_date, r.sale_date IS NULL),
    ('quantity_negative', 'fact_sales', raw.sale_quantity, r.sale_quantity < 0),
    ('total_range', 'fact_sales', raw.sale_total_price, r.sale_total_price IS NULL),
    ('total_negative', 'fact_sales', raw.sale_total_price, r.sale_total_price < 0),
    ('price_range', 'dim_product', raw.product_price, r.product_price IS NULL),
    ('weight_range', 'dim_product', raw.product_weight, r.product_weight IS NULL),
    ('rating_range', 'dim_product', raw.product_rating, r.product_rating IS NULL)
) rules(rule, target_table, raw_value, broken)
WHERE broken AND if(target_table = 'fact_sales', r.id, r.sale_product_id) <> 0
