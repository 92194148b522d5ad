WITH latest AS (SELECT max(sale_date) AS today FROM fact_sales)
SELECT product_id, stock_quantity,
    coalesce(sum(quantity) FILTER (today - sale_date < 28), 0)::BIGINT AS units_28d,
    28::BIGINT * stock_quantity / nullif(units_28d, 0) AS cover_days,
    (expiry_date - today)::INT AS days_to_expiry,
    coalesce(stock_quantity > 0 AND 28::BIGINT * stock_quantity > units_28d * days_to_expiry, false)
        AS expires_first
FROM latest, dim_product LEFT JOIN fact_sales USING (product_id)
GROUP BY product_id, stock_quantity, expiry_date, today
