WITH frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM export_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, row_no))))
    GROUP BY ALL)
SELECT column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_cells,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_cells,
    coalesce(sum(n) FILTER (regexp_matches(cell, '^[\x00-\x20]|[\x00-\x20]$')), 0)::BIGINT
        AS padded_cells,
    count(cell) AS distinct_values, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
    coalesce(max(n) FILTER (cell <> ''), 0) AS top_count
FROM unnest([{{operators/record_fields}}]) names(column_name)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
