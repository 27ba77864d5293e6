WITH verdicts (check_name, fails) AS (
    SELECT 'order_customer', o.customer_id IS NOT NULL AND c.customer_id IS NULL
    FROM sales_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
    UNION ALL
    SELECT 'order_staff', o.staff_id IS NOT NULL AND s.staff_id IS NULL
    FROM sales_orders o LEFT JOIN staff s ON s.staff_id = o.staff_id
    UNION ALL
    SELECT 'order_empty', order_id NOT IN (SELECT order_id FROM order_items) FROM sales_orders
    UNION ALL
    SELECT 'line_order', order_id NOT IN (SELECT order_id FROM sales_orders) FROM order_items
    UNION ALL
    SELECT 'line_product', l.product_id IS NOT NULL AND p.product_id IS NULL
    FROM order_items l LEFT JOIN products p ON p.product_id = l.product_id
    UNION ALL
    SELECT 'line_store', l.store_id <> o.store_id
    FROM order_items l LEFT JOIN sales_orders o USING (order_id)
    UNION ALL
    SELECT 'stock_product', product_id NOT IN (SELECT product_id FROM products) FROM stocks
    UNION ALL
    SELECT 'stock_negative', quantity < 0 FROM stocks
    UNION ALL
    SELECT 'product_category', p.category_id IS NOT NULL AND c.category_id IS NULL
    FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
),
checks AS (
    SELECT unnest([
        'order_customer', 'order_staff', 'order_empty', 'line_order', 'line_product',
        'line_store', 'stock_product', 'stock_negative', 'product_category'
    ]) AS check_name
)
SELECT c.check_name, count(v.check_name) AS checked_rows, count(*) FILTER (fails) AS violations
FROM checks c LEFT JOIN verdicts v ON v.check_name = c.check_name
GROUP BY c.check_name
