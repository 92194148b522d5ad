WITH stored(dimension, id) AS (
    SELECT 'customer', customer_id FROM dim_customer
    UNION ALL SELECT 'seller', seller_id FROM dim_seller
    UNION ALL SELECT 'product', product_id FROM dim_product
    UNION ALL SELECT 'store', store_id FROM dim_store
    UNION ALL SELECT 'supplier', supplier_id FROM dim_supplier),
dimensions AS (SELECT ['customer', 'seller', 'product', 'store', 'supplier'] AS names),
pointers AS (
    SELECT unnest(names) AS dimension, total_price,
        unnest([customer_id, seller_id, product_id, store_id, supplier_id]) AS given
    FROM fact_sales, dimensions),
judged AS (
    SELECT p.*, stored.id IS NULL AS is_unknown
    FROM pointers p LEFT JOIN stored ON stored.dimension = p.dimension AND id = coalesce(given, 0))
SELECT dimension, count(DISTINCT coalesce(given, 0)) FILTER (is_unknown) AS placeholders,
    placeholders + (SELECT count(*) FROM stored s WHERE s.dimension = d.dimension) AS rows_after,
    count(is_unknown) FILTER (given IS NULL) AS facts_changed,
    count(*) FILTER (is_unknown) AS placeholder_facts, count(is_unknown) AS joined_facts,
    coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS joined_revenue
FROM (SELECT unnest(names) AS dimension FROM dimensions) d LEFT JOIN judged USING (dimension)
GROUP BY d.dimension
