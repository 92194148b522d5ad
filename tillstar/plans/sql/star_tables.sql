star_tables(table_name) AS (
    SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier',
                   'fact_sales']))
