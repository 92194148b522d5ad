-- The generated store_id of new names is left out.
SELECT s.*, d.store_id AS stored_id,
    CASE WHEN d.name IS NULL THEN 'inserted'
         WHEN (s.location, s.city, s.state, s.country, s.phone, s.email) IS DISTINCT FROM
              (d.location, d.city, d.state, d.country, d.phone, d.email) THEN 'updated'
         ELSE 'unchanged' END AS action
FROM sent_store s LEFT JOIN dim_store d ON s.name = d.name
UNION ALL
SELECT * EXCLUDE (store_id), store_id, 'unchanged' FROM dim_store ANTI JOIN sent_store USING (name)
