WITH priced AS (
    SELECT sale_id, product_id,
        (sign(total_price) * (((abs(total_price) * 200)::BIGINT + quantity) // (2::BIGINT * quantity))
            * 0.01)::DECIMAL(12, 2) AS unit_price
    FROM fact_sales WHERE quantity > 0 AND product_id <> 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id)
SELECT sale_id, product_id, unit_price, median_price,
    if(unit_price > 3 * median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
