WITH {{operators/archived_records}}
SELECT source_file, row_no, product_price, product_weight, product_rating, sale_total_price,
    (4 - list_count([product_price, product_weight, product_rating, sale_total_price]))::INT
        AS out_of_range
FROM records
