WITH {{operators/archived_records}}, {{operators/sent_dimensions}},
old_facts AS (
    SELECT f.* EXCLUDE (sale_id, store_id, supplier_id), t.name AS store, u.name AS supplier
    FROM fact_sales f
    LEFT JOIN dim_store t USING (store_id) LEFT JOIN dim_supplier u USING (supplier_id)),
new_facts AS (
    SELECT source_sale_id, sale_date, customer_id, seller_id, product_id, quantity, total_price,
        nullif(store_name, ''), nullif(supplier_name, '')
    FROM sales),
pairs(table_name, old, new) AS (
    SELECT 'dim_customer', o.row, n.row
    FROM (SELECT customer_id, to_json(t) AS row FROM dim_customer t) o
    FULL JOIN (SELECT customer_id, to_json(t) AS row FROM sent_customer t) n USING (customer_id)
    UNION ALL
    SELECT 'dim_seller', o.row, n.row
    FROM (SELECT seller_id, to_json(t) AS row FROM dim_seller t) o
    FULL JOIN (SELECT seller_id, to_json(t) AS row FROM sent_seller t) n USING (seller_id)
    UNION ALL
    SELECT 'dim_product', o.row, n.row
    FROM (SELECT product_id, to_json(t) AS row FROM dim_product t) o
    FULL JOIN (SELECT product_id, to_json(t) AS row
               FROM (SELECT * EXCLUDE records FROM sent_product) t) n USING (product_id)
    UNION ALL
    SELECT 'dim_store', o.row, n.row
    FROM (SELECT name, to_json(t) AS row FROM (SELECT * EXCLUDE store_id FROM dim_store) t) o
    FULL JOIN (SELECT name, to_json(t) AS row FROM sent_store t) n USING (name)
    UNION ALL
    SELECT 'dim_supplier', o.row, n.row
    FROM (SELECT name, to_json(t) AS row FROM (SELECT * EXCLUDE supplier_id FROM dim_supplier) t) o
    FULL JOIN (SELECT name, to_json(t) AS row FROM sent_supplier t) n USING (name)
    UNION ALL
    SELECT 'fact_sales', '{}', '{}' FROM (FROM old_facts INTERSECT ALL FROM new_facts)
    UNION ALL
    SELECT 'fact_sales', '{}', NULL FROM (FROM old_facts EXCEPT ALL FROM new_facts)
    UNION ALL
    SELECT 'fact_sales', NULL, '{}' FROM (FROM new_facts EXCEPT ALL FROM old_facts))
SELECT table_name,
    count(*) FILTER (old = new) AS unchanged,
    count(*) FILTER (old <> new) AS changed,
    count(old) FILTER (new IS NULL) AS removed,
    count(new) FILTER (old IS NULL) AS added
FROM ({{reports/star_table_counts}}) LEFT JOIN pairs USING (table_name)
GROUP BY table_name
