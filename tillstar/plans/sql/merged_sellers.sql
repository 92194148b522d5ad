SELECT sent.*, CASE WHEN stored.seller_id IS NULL THEN 'inserted'
                    WHEN sent IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
FROM sent_seller sent LEFT JOIN dim_seller stored ON sent.seller_id = stored.seller_id
UNION ALL
SELECT *, 'unchanged' FROM dim_seller ANTI JOIN sent_seller USING (seller_id)
