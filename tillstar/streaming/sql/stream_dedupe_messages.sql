-- Which copy is kept is left out.
SELECT DISTINCT msg_key, sha256(msg_value) AS value_sha256
FROM sale_messages WHERE msg_value IS NOT NULL
