WITH {{operators/message_records}}
SELECT r.msg_partition, r.msg_offset, field,
    regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS date_text,
    r.sale_product_id AS product_id,
    CASE WHEN field = 'sale_date' THEN if(r.id <> 0, 'sale_quarantined', 'none')
         WHEN n IN (SELECT min(n) FROM products ANTI JOIN dim_product USING (product_id)
                    GROUP BY product_id) THEN 'null_kept'
         ELSE 'none' END AS effect
FROM records r JOIN cells raw USING (n), LATERAL (VALUES
    ('sale_date', raw.sale_date, r.sale_date),
    ('product_release_date', raw.product_release_date, r.product_release_date),
    ('product_expiry_date', raw.product_expiry_date, r.product_expiry_date)
) dates(field, cell, meaning)
WHERE meaning IS NULL AND date_text <> ''
    AND (field = 'sale_date' OR raw.sale_product_id IS NOT NULL)
