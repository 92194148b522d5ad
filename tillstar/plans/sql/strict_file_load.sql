WITH {{operators/archived_records}},
tested AS (
    SELECT *, (id <> 0 AND NOT is_sale) OR (sale_product_id <> 0 AND NOT is_product) AS bad
    FROM records)
SELECT source_file, count(*) AS records, count(*) FILTER (bad) AS bad_records,
    min(row_no) FILTER (bad) AS first_bad_row, NOT bool_or(bad) AS loaded,
    if(loaded, count(*) FILTER (is_sale), 0) AS facts,
    if(loaded, sum(if(is_sale, sale_total_price, 0)), 0)::DECIMAL(22, 2) AS revenue
FROM tested GROUP BY source_file
