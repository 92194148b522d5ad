-- msg_value holds the sending time and is left out.
WITH {{operators/csv_lines}}
SELECT source_file, row_no, nullif(cell_list[list_position(header, 'id')], '') AS msg_key,
    NOT list_contains(header, 'id') AS clock_key, header AS field_names,
    list_resize(cell_list, len(header)) AS field_values
FROM csv_lines WHERE row_no > 0 AND source_file GLOB 'MOCK_DATA*.csv'
