WITH spend AS (
    SELECT c.customer_id, sum(l.quantity * l.unit_price)::DECIMAL(18,2) AS total_spent
    FROM customers c
    LEFT JOIN sales_orders o USING (customer_id)
    LEFT JOIN order_items l USING (order_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    total_spent,
    if(total_spent > 5000, 'VIP', 'Regular') AS status,
    'Customer ' || customer_id || ' is ' || status AS message
FROM spend
