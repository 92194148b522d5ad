SELECT table_name, row_count
FROM (VALUES
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_seller', (SELECT count(*) FROM dim_seller)),
    ('dim_store', (SELECT count(*) FROM dim_store)),
    ('dim_supplier', (SELECT count(*) FROM dim_supplier)),
    ('fact_sales', (SELECT count(*) FROM fact_sales))
) counts(table_name, row_count)
