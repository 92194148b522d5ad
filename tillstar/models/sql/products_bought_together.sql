WITH {{models/basket_pairs}},
supports AS (SELECT product_id, count(*) AS support FROM lines GROUP BY product_id)
SELECT p.product_id,
    (row_number() OVER (PARTITION BY p.product_id ORDER BY baskets DESC, other_id))::INT AS place,
    other_id, baskets, baskets / own.support AS confidence,
    confidence / (other.support / (SELECT max(basket) FROM lines)) AS lift
FROM pairs p
JOIN supports own ON own.product_id = p.product_id
JOIN supports other ON other.product_id = other_id
QUALIFY place <= 5
