WITH {{operators/message_entries}},
dated AS (
    SELECT *, msg_ts::DATE AS msg_day, count(*) OVER (PARTITION BY msg_ts::DATE) AS day_objects,
        [{{operators/record_fields}}, '_source_file', '_timestamp'] AS expected
    FROM inputs WHERE keys IS NOT NULL),
drifts AS (
    SELECT *, 'missing' AS drift,
        unnest([key FOR key IN expected IF NOT list_contains(keys, key)]) AS field
    FROM dated
    UNION ALL
    SELECT *, 'unexpected',
        unnest(list_distinct([key FOR key IN keys IF NOT list_contains(expected, key)]))
    FROM dated)
SELECT msg_day, field, drift, count(*) AS affected, day_objects, min(msg_ts) AS first_seen
FROM drifts GROUP BY ALL
