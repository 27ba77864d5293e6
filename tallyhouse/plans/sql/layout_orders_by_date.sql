SELECT order_id, order_date, customer_id, store_id, order_status
FROM sales_orders
WHERE order_date BETWEEN '2025-10-01' AND '2025-12-31'
