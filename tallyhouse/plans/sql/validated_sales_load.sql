SELECT
    l.order_id,
    l.product_id,
    quantity,
    unit_price,
    customer_id,
    order_date,
    CASE
        WHEN o.order_id IS NULL THEN 'unknown order'
        WHEN order_date IS NULL THEN 'missing date'
        WHEN p.product_id IS NULL THEN 'unknown product'
        WHEN quantity IS NULL THEN 'missing quantity'
        WHEN unit_price IS NULL THEN 'missing price'
    END AS reject_reason
FROM order_items l
LEFT JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
