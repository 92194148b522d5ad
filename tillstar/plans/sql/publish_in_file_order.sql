-- The times, the keys that may be times, the partitions and the offsets are left out.
WITH {{operators/csv_lines}}
SELECT row_number() OVER (ORDER BY source_file, row_no) AS send_no, source_file,
    cell_list[list_position(header, 'id')] AS id,
    cell_list[list_position(header, 'sale_total_price')] AS sale_total_price
FROM csv_lines WHERE row_no > 0 AND source_file GLOB 'MOCK_DATA*.csv'
