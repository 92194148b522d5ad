{{operators/csv_lines}},
inputs AS MATERIALIZED (
    SELECT source_file, row_no, header AS keys, cell_list,
        row_number() OVER (ORDER BY source_file, row_no) AS n
    FROM csv_lines WHERE row_no > 0 AND source_file GLOB 'MOCK_DATA*.csv'),
entries AS (SELECT n, unnest(keys) AS key, unnest(cell_list) AS value FROM inputs),
{{operators/accepted_cells}},
{{operators/typed_records}}
