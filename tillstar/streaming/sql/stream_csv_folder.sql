WITH {{operators/export_records}}
SELECT source_file, row_no, source_sale_id, sale_date, customer_id, seller_id, product_id,
    store_name, supplier_name, quantity, total_price
FROM sales
