-- Defines `csv_lines`, one row per CSV record with its cells and header. The header is row 0.
record_texts AS (
    SELECT file_name AS source_file, unnest(texts) AS text,
        generate_subscripts(texts, 1) - 1 AS row_no
    FROM (SELECT file_name, regexp_extract_all(replace(content, e'\r\n', e'\n'),
                                               '(?:"[^"]*"|[^"\n])+') AS texts
          FROM export_files)),
csv_lines AS (
    SELECT *, first(cell_list) OVER (PARTITION BY source_file ORDER BY row_no) AS header
    FROM (SELECT source_file, row_no,
              [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(',' || text, ',((?:"[^"]*")+|[^,]*)', 1)] AS cell_list
          FROM record_texts))
