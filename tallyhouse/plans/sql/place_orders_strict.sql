WITH placed AS (
    SELECT DISTINCT *
    FROM order_requests
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
    WHERE quantity IS NOT NULL
)
SELECT
    store_id,
    product_id,
    (s.quantity - coalesce(sum(p.quantity), 0))::BIGINT AS quantity,
    count(p.request_id) AS orders_placed
FROM stocks s LEFT JOIN placed p USING (store_id, product_id)
GROUP BY store_id, product_id, s.quantity
