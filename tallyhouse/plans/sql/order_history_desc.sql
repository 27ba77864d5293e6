SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id) AS position,
    order_id,
    order_date,
    sum(quantity * unit_price)::DECIMAL(18,2) AS order_total
FROM sales_orders JOIN order_items USING (order_id)
WHERE customer_id IS NOT NULL AND order_date BETWEEN '2017-01-01' AND '2025-12-31'
GROUP BY customer_id, order_id, order_date
