cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY source_file, row_no) AS n FROM export_rows),
{{operators/typed_records}}
