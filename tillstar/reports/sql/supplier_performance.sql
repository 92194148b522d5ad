SELECT u.supplier_id, u.name, u.country, count(sale_id) AS sales,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT p.product_id) AS products,
    coalesce(sum(total_price) FILTER (nullif(t.country, '') <> nullif(u.country, '')), 0)
        ::DECIMAL(22, 2) AS revenue_abroad,
    avg(rating)::DOUBLE AS average_rating
FROM dim_supplier u
LEFT JOIN fact_sales f ON f.supplier_id = u.supplier_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_store t ON t.store_id = f.store_id
GROUP BY ALL
