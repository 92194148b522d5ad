WITH {{operators/message_records}}, {{operators/sent_dimensions}},
actions(table_name, action) AS (
    SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier',
                   'fact_sales']), NULL
    UNION ALL SELECT 'dim_customer', action FROM ({{plans/merged_customers}})
    UNION ALL SELECT 'dim_seller', action FROM ({{plans/merged_sellers}})
    UNION ALL SELECT 'dim_product', action FROM ({{plans/merged_products}})
    UNION ALL SELECT 'dim_store', action FROM ({{plans/merged_stores}})
    UNION ALL SELECT 'dim_supplier', action FROM ({{plans/merged_suppliers}})
    UNION ALL SELECT 'dim_product', 'quarantined' FROM records
              WHERE sale_product_id <> 0 AND NOT is_product
    UNION ALL SELECT 'fact_sales', 'unchanged' FROM fact_sales
    UNION ALL SELECT 'fact_sales', if(is_sale, 'inserted', 'quarantined') FROM records WHERE id <> 0)
SELECT table_name,
    count(*) FILTER (action IN ('updated', 'unchanged')) AS rows_before,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'quarantined') AS quarantined,
    count(*) FILTER (action <> 'quarantined') AS rows_after
FROM actions GROUP BY table_name
