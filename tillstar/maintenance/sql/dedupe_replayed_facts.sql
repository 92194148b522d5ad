SELECT *, count(*) OVER same_sale AS copies
FROM fact_sales
WINDOW same_sale AS (
    PARTITION BY source_sale_id, sale_date, customer_id, seller_id, product_id, quantity, total_price)
QUALIFY sale_id = max(sale_id) OVER same_sale
