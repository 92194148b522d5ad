SELECT sale_id, coalesce(COLUMNS(* EXCLUDE (sale_id))::TEXT, '')
FROM (
    SELECT sale_id, source_sale_id AS id, strftime(sale_date, '%-m/%-d/%Y') AS sale_date,
        quantity AS sale_quantity, total_price AS sale_total_price, customer_id AS sale_customer_id,
        c.last_name AS customer_last_name, c.country AS customer_country, e.email AS seller_email,
        p.name AS product_name, p.price AS product_price, p.description AS product_description,
        strftime(p.expiry_date, '%-m/%-d/%Y') AS product_expiry_date, t.name AS store_name,
        u.name AS supplier_name
    FROM fact_sales
    LEFT JOIN dim_customer c USING (customer_id)
    LEFT JOIN dim_seller e USING (seller_id)
    LEFT JOIN dim_product p USING (product_id)
    LEFT JOIN dim_store t USING (store_id)
    LEFT JOIN dim_supplier u USING (supplier_id))
