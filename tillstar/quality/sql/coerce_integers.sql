WITH {{operators/archived_records}}
SELECT source_file, row_no, id, sale_customer_id, sale_seller_id, sale_product_id, customer_age,
    product_quantity, product_reviews, sale_quantity
FROM records
