-- From `records` and `products`, defines the five dimensions that a load into an empty star gives.
sent_customer AS (
    SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name, age, email, country,
        postal_code, pet_type, pet_name, pet_breed
    FROM (SELECT n, sale_customer_id AS customer_id, COLUMNS('^customer_(.*)') AS "\1" FROM records)
    WHERE customer_id <> 0 ORDER BY n DESC),
sent_seller AS (
    SELECT DISTINCT ON (sale_seller_id) sale_seller_id AS seller_id, COLUMNS('^seller_(.*)') AS "\1"
    FROM records WHERE sale_seller_id <> 0 ORDER BY n DESC),
sent_store AS (
    SELECT DISTINCT ON (store_name) COLUMNS('^store_(.*)') AS "\1"
    FROM records WHERE store_name <> '' ORDER BY n DESC),
sent_supplier AS (
    SELECT DISTINCT ON (supplier_name) COLUMNS('^supplier_(.*)') AS "\1"
    FROM records WHERE supplier_name <> '' ORDER BY n DESC),
sent_product AS (
    SELECT span.product_id, l.product_name AS name, l.product_category AS category,
        l.product_price AS price, l.product_quantity AS stock_quantity, l.product_weight AS weight,
        f.product_color AS color, f.product_size AS size, l.product_brand AS brand,
        f.product_material AS material, l.product_description AS description,
        l.product_rating AS rating, f.product_reviews AS reviews,
        f.product_release_date AS release_date, f.product_expiry_date AS expiry_date, span.records
    FROM (SELECT product_id, min(n) AS first_n, max(n) AS last_n, count(*) AS records
          FROM products GROUP BY product_id) span
    JOIN products f ON f.n = first_n
    JOIN products l ON l.n = last_n)
