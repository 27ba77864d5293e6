WITH orders AS (
    SELECT *, sum(quantity) OVER in_turn AS need
    FROM (SELECT DISTINCT * FROM order_requests WHERE quantity > 0)
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
    WINDOW in_turn AS (PARTITION BY store_id, product_id ORDER BY requested_at, request_id)
),
deliveries AS (
    SELECT *, sum(restock_qty) OVER in_turn AS delivered
    FROM (SELECT DISTINCT * FROM restock_requests WHERE restock_qty > 0)
    WINDOW in_turn AS (PARTITION BY store_id, product_id ORDER BY requested_at, request_id)
)
SELECT
    o.request_id,
    o.store_id,
    o.product_id,
    o.quantity,
    o.requested_at,
    d.request_id AS delivery_id,
    CASE
        WHEN s.quantity >= need THEN o.requested_at
        WHEN d.request_id IS NOT NULL THEN greatest(o.requested_at, d.requested_at)
    END AS filled_at,
    CASE
        WHEN filled_at IS NULL THEN 'unfilled'
        WHEN filled_at > o.requested_at THEN 'waited'
        ELSE 'immediate'
    END AS status
FROM orders o
JOIN stocks s ON s.store_id = o.store_id AND s.product_id = o.product_id AND s.quantity IS NOT NULL
LEFT JOIN deliveries d
    ON d.store_id = o.store_id
    AND d.product_id = o.product_id
    AND s.quantity < need
    AND s.quantity + delivered >= need
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY delivered) = 1
