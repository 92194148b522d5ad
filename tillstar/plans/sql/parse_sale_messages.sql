WITH {{operators/message_records}},
unrounded AS (
    SELECT records.* REPLACE (
            unrounded_sale_total_price AS sale_total_price, unrounded_product_price AS product_price,
            unrounded_product_weight AS product_weight, unrounded_product_rating AS product_rating),
        cells.sale_customer_id IS NOT NULL AS has_customer,
        cells.sale_seller_id IS NOT NULL AS has_seller,
        cells.sale_product_id IS NOT NULL AS has_product
    FROM records JOIN cells USING (n)),
masked AS (
    SELECT COLUMNS('^(msg_|id$|sale_|store_|supplier_)'),
        if(has_customer, COLUMNS('^customer_[^a]'), NULL),
        if(has_customer, customer_age, 0) AS customer_age,
        if(has_seller, COLUMNS('^seller_'), NULL),
        if(has_product, COLUMNS('^product_(price|quantity|weight|rating|reviews)'), 0),
        if(has_product, COLUMNS('^product_(name|c|size|brand|material|description|.*date)'), NULL)
    FROM unrounded)
SELECT msg_partition, msg_offset, id, sale_date, sale_quantity, sale_total_price, sale_customer_id,
    customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
    customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, sale_seller_id,
    seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code,
    sale_product_id, product_name, product_category, product_price, product_quantity,
    product_weight, product_color, product_size, product_brand, product_material,
    product_description, product_rating, product_reviews, product_release_date, product_expiry_date,
    store_name, store_location, store_city, store_state, store_country, store_phone, store_email,
    supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
    supplier_city, supplier_country
FROM masked
