WITH lowered AS (
    SELECT s.quantity - coalesce(sum(l.quantity), 0) AS quantity
    FROM stocks s LEFT JOIN order_items l USING (store_id, product_id)
    GROUP BY store_id, product_id, s.quantity
)
SELECT
    'customers' AS table_name,
    count(*) AS row_count,
    NULL::BIGINT AS last_id,
    NULL::BIGINT AS total_quantity
FROM customers
UNION ALL SELECT 'sales_orders', count(*), NULL, NULL FROM sales_orders
UNION ALL SELECT 'order_items', count(*), NULL, sum(quantity)::BIGINT FROM order_items
UNION ALL SELECT 'stocks', count(*), NULL, sum(quantity)::BIGINT FROM lowered
UNION ALL SELECT 'customer_log', count(*), nullif(count(*), 0), NULL FROM customers
UNION ALL SELECT 'order_audit', count(*), nullif(count(*), 0), NULL FROM sales_orders
UNION ALL
SELECT 'price_history', count(DISTINCT update_id), nullif(count(DISTINCT update_id), 0), NULL
FROM product_updates
WHERE list_contains(updated_columns, 'list_price')
