-- The generated sale_id is left out.
WITH {{operators/message_entries}}, {{operators/verdicts}},
cells AS (
    SELECT * FROM verdicts
    WHERE keys IS NOT NULL AND missing_keys <> []
        AND NOT list_has_any(missing_keys, ['id', 'sale_quantity', 'sale_total_price'])),
{{operators/typed_records}}
SELECT source_sale_id, sale_date, customer_id, seller_id, product_id, store_id, supplier_id,
    quantity, total_price
FROM sales
LEFT JOIN dim_store t ON t.name = nullif(store_name, '')
LEFT JOIN dim_supplier u ON u.name = nullif(supplier_name, '')
