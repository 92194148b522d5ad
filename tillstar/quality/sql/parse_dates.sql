WITH {{operators/archived_records}}
SELECT source_file, row_no, r.sale_date, r.product_release_date, r.product_expiry_date,
    len(list_filter([
        r.sale_date IS NULL AND t.sale_date <> '',
        r.product_release_date IS NULL AND t.product_release_date <> '',
        r.product_expiry_date IS NULL AND t.product_expiry_date <> ''], lambda bad: bad))::INT
        AS unreadable
FROM records r JOIN trimmed t USING (n)
