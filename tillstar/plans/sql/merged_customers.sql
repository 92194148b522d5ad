SELECT sent.*, CASE WHEN stored.customer_id IS NULL THEN 'inserted'
                    WHEN sent IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
FROM sent_customer sent LEFT JOIN dim_customer stored ON sent.customer_id = stored.customer_id
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN sent_customer USING (customer_id)
