WITH {{operators/message_records}}, {{operators/sent_dimensions}},
totals(table_name, row_count, total) AS (
    SELECT 'dim_customer', count(*), sum(age)::DECIMAL(22, 2) FROM sent_customer
    UNION ALL SELECT 'dim_seller', count(*), sum(length(country))::BIGINT FROM sent_seller
    UNION ALL SELECT 'dim_product', count(*), sum(price) FROM sent_product
    UNION ALL SELECT 'dim_store', count(*), sum(length(country))::BIGINT FROM sent_store
    UNION ALL SELECT 'dim_supplier', count(*), sum(length(country))::BIGINT FROM sent_supplier
    UNION ALL SELECT 'fact_sales', count(*), sum(total_price) FROM sales)
SELECT table_name, row_count, row_count AS key_count,
    coalesce(total, 0)::DECIMAL(22, 2) AS control_total
FROM totals
