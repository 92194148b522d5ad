WITH RECURSIVE {{models/basket_pairs}},
sets(product_ids, holders) AS (
    SELECT [product_id], list(basket) FROM lines GROUP BY product_id
    UNION ALL
    SELECT list_append(product_ids, product_id), list(basket)
    FROM (SELECT product_ids, unnest(holders) AS basket FROM sets) JOIN lines USING (basket)
    WHERE product_id > product_ids[-1]
    GROUP BY product_ids, product_id HAVING count(*) >= 5)
SELECT product_ids, len(product_ids)::INT AS set_size, len(holders) AS baskets
FROM sets WHERE len(product_ids) >= 2
