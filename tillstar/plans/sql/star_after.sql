-- From the typed records in `applied`, every row of the stored star once they are loaded: its
-- table, its key, its `content` as text and the `amount` that it adds to the control total.
WITH records AS (FROM applied),
products AS (SELECT *, sale_product_id AS product_id FROM applied WHERE is_product),
{{operators/sent_dimensions}}
SELECT 'dim_customer' AS table_name, customer_id::VARCHAR AS key,
    to_json(row(*COLUMNS(* EXCLUDE (action))))::VARCHAR AS content, age::DECIMAL(22, 2) AS amount
FROM ({{plans/merged_customers}})
UNION ALL
SELECT 'dim_seller', seller_id, to_json(row(*COLUMNS(* EXCLUDE (action)))), length(country)
FROM ({{plans/merged_sellers}})
UNION ALL
SELECT 'dim_product', product_id, to_json(row(*COLUMNS(* EXCLUDE (action)))), price
FROM ({{plans/merged_products}})
UNION ALL
SELECT 'dim_store', name, to_json(row(*COLUMNS(* EXCLUDE (action)))), length(country)
FROM ({{plans/merged_stores}})
UNION ALL
SELECT 'dim_supplier', name, to_json(row(*COLUMNS(* EXCLUDE (action)))), length(country)
FROM ({{plans/merged_suppliers}})
UNION ALL SELECT 'fact_sales', sale_id, '[]', total_price FROM fact_sales
UNION ALL SELECT 'fact_sales', 'new ' || n, '[]', sale_total_price FROM applied WHERE is_sale
