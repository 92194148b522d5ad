-- Each count is named "<column> <rule>".
WITH counts AS (
    SELECT 'dim_customer' AS table_name,
        count(*) - count(DISTINCT customer_id) AS "customer_id key",
        count(*) - count(first_name) AS "first_name not_null",
        count(*) - count(last_name) AS "last_name not_null"
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_seller' AS table_name,
        count(*) - count(DISTINCT seller_id) AS "seller_id key",
        count(*) - count(first_name) AS "first_name not_null",
        count(*) - count(last_name) AS "last_name not_null"
    FROM dim_seller
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name,
        count(*) - count(DISTINCT product_id) AS "product_id key",
        count(*) - count(name) AS "name not_null"
    FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name,
        count(*) - count(DISTINCT store_id) AS "store_id key",
        count(*) - count(DISTINCT name) AS "name key",
        count(*) - count(name) AS "name not_null"
    FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_supplier' AS table_name,
        count(*) - count(DISTINCT supplier_id) AS "supplier_id key",
        count(*) - count(DISTINCT name) AS "name key",
        count(*) - count(name) AS "name not_null"
    FROM dim_supplier
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name,
        count(*) - count(DISTINCT sale_id) AS "sale_id key",
        count(*) - count(sale_date) AS "sale_date not_null",
        count(*) - count(quantity) AS "quantity not_null",
        count(*) - count(total_price) AS "total_price not_null",
        count(*) FILTER (quantity < 0) AS "quantity not_negative",
        count(*) FILTER (total_price < 0) AS "total_price not_negative"
    FROM fact_sales)
SELECT table_name, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS rule,
    violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME label VALUE violations)
