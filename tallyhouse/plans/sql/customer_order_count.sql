SELECT c.customer_id, count(o.order_id) AS order_count, NULL::VARCHAR AS message
FROM customers c
LEFT JOIN sales_orders o USING (customer_id)
GROUP BY ALL
UNION
SELECT customer_id, NULL, 'Customer does not exist'
FROM sales_orders ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
