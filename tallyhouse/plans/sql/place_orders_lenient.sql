WITH checked AS (
    SELECT DISTINCT
        r.*,
        p.list_price,
        CASE
            WHEN c.customer_id IS NULL THEN 'Error: unknown customer'
            WHEN p.product_id IS NULL THEN 'Error: unknown product'
            WHEN r.quantity IS NULL THEN 'Error: missing quantity'
        END AS message
    FROM order_requests r
    LEFT JOIN customers c ON c.customer_id = r.customer_id
    LEFT JOIN products p ON p.product_id = r.product_id
),
placed AS (
    SELECT
        request_id,
        (SELECT coalesce(max(order_id), 0) FROM sales_orders)
            + row_number() OVER (ORDER BY request_id) AS order_id,
        requested_at::DATE AS order_date,
        list_price AS unit_price
    FROM checked
    WHERE message IS NULL
)
SELECT request_id, customer_id, product_id, quantity, order_id, order_date, unit_price, message
FROM checked LEFT JOIN placed USING (request_id)
