WITH stores AS (
    SELECT store_id, trim(regexp_replace(lower(name), '[\x00-\x20]+', ' ', 'g'), ' ') AS plain_name,
        count(sale_id) AS facts_before
    FROM dim_store LEFT JOIN fact_sales USING (store_id) GROUP BY ALL),
merged AS (
    SELECT *, if(plain_name = '', store_id, min(store_id) OVER (PARTITION BY plain_name))
        AS survivor_id
    FROM stores)
SELECT store_id, plain_name, survivor_id, facts_before,
    if(store_id = survivor_id, sum(facts_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
        AS facts_after
FROM merged
