WITH plain AS (
    SELECT *, trim(regexp_replace(lower(name), '[\x00-\x20]+', ' ', 'g'), ' ') AS text
    FROM dim_supplier WHERE country <> ''),
pairs AS (
    SELECT a.supplier_id, b.supplier_id AS other_id, a.name, b.name AS other_name,
        string_split(a.text, '') AS one, string_split(b.text, '') AS other
    FROM plain a JOIN plain b ON a.country = b.country AND a.supplier_id < b.supplier_id
    WHERE a.text <> '' AND b.text <> ''),
-- levenshtein counts bytes, so each pair is respelled with one byte per code point.
lettered AS (SELECT *, list_distinct(one || other) AS letters FROM pairs),
measured AS (
    SELECT supplier_id, other_id, name, other_name, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN one], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN other], ''))::INT AS distance
    FROM lettered)
SELECT * FROM measured WHERE distance <= 2
