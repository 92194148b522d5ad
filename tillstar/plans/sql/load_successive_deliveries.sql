WITH {{plans/star_tables}},
middles AS (
    SELECT msg_partition, (min(msg_offset) + max(msg_offset)) / 2 AS middle
    FROM sale_messages GROUP BY msg_partition),
sent AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivery, n) AS n)
    FROM (SELECT *, if(msg_offset <= middle, 1, 2) AS delivery
          FROM (WITH {{operators/message_records}} FROM records) JOIN middles USING (msg_partition)
          UNION ALL BY NAME
          SELECT *, 3 AS delivery FROM (WITH {{operators/export_records}} FROM records))),
states AS MATERIALIZED (
    SELECT 0 AS delivery, *
    FROM (WITH applied AS (FROM sent WHERE delivery <= 0) FROM ({{plans/star_after}}))
    UNION ALL SELECT 1, *
    FROM (WITH applied AS (FROM sent WHERE delivery <= 1) FROM ({{plans/star_after}}))
    UNION ALL SELECT 2, *
    FROM (WITH applied AS (FROM sent WHERE delivery <= 2) FROM ({{plans/star_after}}))
    UNION ALL SELECT 3, *
    FROM (WITH applied AS (FROM sent WHERE delivery <= 3) FROM ({{plans/star_after}})))
SELECT delivery, table_name, count(earlier.key) AS rows_before,
    count(*) FILTER (earlier.content <> later.content) AS updated, count(later.key) AS rows_after,
    coalesce(sum(later.amount), 0)::DECIMAL(22, 2) AS control_total
FROM (VALUES (1), (2), (3)) runs(delivery) CROSS JOIN star_tables
LEFT JOIN states later USING (delivery, table_name)
LEFT JOIN (SELECT * REPLACE (delivery + 1 AS delivery) FROM states) earlier
    USING (delivery, table_name, key)
GROUP BY delivery, table_name
