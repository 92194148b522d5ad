-- The generated supplier_id of new names is left out.
SELECT s.*, d.supplier_id AS stored_id,
    CASE WHEN d.name IS NULL THEN 'inserted'
         WHEN (s.contact, s.email, s.phone, s.address, s.city, s.country) IS DISTINCT FROM
              (d.contact, d.email, d.phone, d.address, d.city, d.country) THEN 'updated'
         ELSE 'unchanged' END AS action
FROM sent_supplier s LEFT JOIN dim_supplier d ON s.name = d.name
UNION ALL
SELECT * EXCLUDE (supplier_id), supplier_id, 'unchanged'
FROM dim_supplier ANTI JOIN sent_supplier USING (name)
