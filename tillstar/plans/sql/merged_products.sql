SELECT * EXCLUDE (records), 'inserted' AS action
FROM sent_product ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT s.* EXCLUDE (records) REPLACE (
        d.color AS color, d.size AS size, d.material AS material, d.reviews AS reviews,
        d.release_date AS release_date, d.expiry_date AS expiry_date),
    if((s.name, s.category, s.price, s.stock_quantity, s.weight, s.brand, s.rating, s.description)
       IS DISTINCT FROM
       (d.name, d.category, d.price, d.stock_quantity, d.weight, d.brand, d.rating, d.description),
       'updated', 'unchanged')
FROM sent_product s JOIN dim_product d ON s.product_id = d.product_id
UNION ALL
SELECT *, 'unchanged' FROM dim_product ANTI JOIN sent_product USING (product_id)
