-- The longest match is left out.
WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
item_windows AS (
    SELECT item_id::VARCHAR AS item, width,
        unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL)
    WHERE width > 0),
document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS place
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
