WITH mix AS (
    SELECT pet_type, category, count(*) AS sales, count(DISTINCT customer_id) AS customers,
        sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
    GROUP BY pet_type, category)
SELECT *, sales / sum(sales) OVER (PARTITION BY pet_type) AS sales_share,
    sales_share / (sum(sales) OVER (PARTITION BY category) / sum(sales) OVER ()) AS lift
FROM mix
