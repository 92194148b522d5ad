-- The generated entry_id is left out.
WITH pointers(lookup, value, parent_value) AS (
    SELECT 'country', country, NULL FROM dim_customer
    UNION ALL SELECT 'country', country, NULL FROM dim_seller
    UNION ALL SELECT 'country', country, NULL FROM dim_store
    UNION ALL SELECT 'country', country, NULL FROM dim_supplier
    UNION ALL SELECT 'city', city, country FROM dim_store
    UNION ALL SELECT 'city', city, country FROM dim_supplier
    UNION ALL SELECT 'pet_type', pet_type, NULL FROM dim_customer
    UNION ALL SELECT 'pet_breed', pet_breed, pet_type FROM dim_customer
    UNION ALL SELECT 'category', category, NULL FROM dim_product
    UNION ALL SELECT 'brand', brand, NULL FROM dim_product)
SELECT *, count(*) AS members FROM pointers WHERE value IS NOT NULL GROUP BY ALL
