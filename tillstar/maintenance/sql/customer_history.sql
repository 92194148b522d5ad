WITH {{operators/message_records}},
sent AS (
    SELECT n, msg_ts, sale_customer_id AS customer_id, COLUMNS('^customer_(.*)') AS "\1",
        row(*COLUMNS('^customer_')) AS attributes
    FROM records WHERE sale_customer_id <> 0),
flagged AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY n)
        AS opens
    FROM sent),
versions AS (
    SELECT * EXCLUDE (n, msg_ts, attributes, opens), min(msg_ts) AS valid_from, count(*) AS records
    FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY n))::BIGINT AS version
          FROM flagged)
    GROUP BY ALL)
SELECT customer_id, version, first_name, last_name, age, email, country, postal_code, pet_type,
    pet_name, pet_breed, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, records
FROM versions
