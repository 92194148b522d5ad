-- Follows `sent_dimensions`. The generated sale_id is left out.
SELECT source_sale_id, sale_date, customer_id, seller_id, product_id, quantity, total_price,
    c.country AS customer_country, e.country AS seller_country, p.price AS product_price,
    p.color AS product_color, t.name AS store_name, t.phone AS store_phone,
    u.name AS supplier_name, u.contact AS supplier_contact
FROM sales
LEFT JOIN sent_customer c USING (customer_id)
LEFT JOIN sent_seller e USING (seller_id)
LEFT JOIN sent_product p USING (product_id)
LEFT JOIN sent_store t ON t.name = sales.store_name
LEFT JOIN sent_supplier u ON u.name = sales.supplier_name
