-- Defines `inputs`, one row per message with its place `n` in message order and its top-level
-- `keys` (null unless it is a strict JSON object), and `entries`, the last value of each key.
object_texts AS (
    SELECT *, row_number() OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS n,
        regexp_extract(msg_value,
            replace('^\s*\{(?:@|\{(?:@|\{(?:@)*\})*\})*\}', '@', '"(?:[^"\\]|\\.)*"|[^"{}]')
        ) AS object_text
    FROM sale_messages),
objects AS MATERIALIZED (
    SELECT * EXCLUDE (object_text),
        CASE WHEN json_valid(object_text) AND NOT regexp_matches(
            regexp_replace(object_text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN object_text END AS object
    FROM object_texts),
inputs AS (SELECT * EXCLUDE (object), json_keys(object) AS keys FROM objects),
entries AS (
    SELECT n, key, arg_max_null(value, place) AS value
    FROM (SELECT n, unnest(json_keys(object)) AS key, unnest(object ->> '$.*') AS value,
                 generate_subscripts(json_keys(object), 1) AS place
          FROM objects)
    GROUP BY n, key)
