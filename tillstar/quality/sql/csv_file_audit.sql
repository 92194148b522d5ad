WITH {{operators/csv_lines}},
expected AS (SELECT [{{operators/record_fields}}] AS names)
SELECT file_name, file_name GLOB 'MOCK_DATA*.csv' AS is_export,
    count(*) FILTER (row_no > 0) AS records,
    count(*) FILTER (len(cell_list) < len(header)) AS short_records,
    count(*) FILTER (len(cell_list) > len(header)) AS long_records,
    list_sort([name FOR name IN names IF NOT list_contains(coalesce(header, []), name)])
        AS missing_columns,
    list_sort(list_distinct([name FOR name IN coalesce(header, []) IF NOT list_contains(names, name)]))
        AS extra_columns
FROM expected, export_files LEFT JOIN csv_lines ON source_file = file_name
GROUP BY file_name, header, names
