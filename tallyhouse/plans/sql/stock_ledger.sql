WITH placed AS (
    SELECT DISTINCT *
    FROM order_requests
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
    WHERE quantity IS NOT NULL
),
movements AS (
    SELECT DISTINCT
        'restock' AS kind,
        request_id,
        store_id,
        product_id,
        requested_at,
        restock_qty::BIGINT AS delta
    FROM restock_requests
    WHERE restock_qty IS NOT NULL
    UNION ALL
    SELECT 'order', request_id, store_id, product_id, requested_at, -(quantity::BIGINT)
    FROM placed
)
SELECT
    m.*,
    s.quantity + sum(delta) OVER (
        PARTITION BY store_id, product_id ORDER BY requested_at, kind DESC, request_id
    )::BIGINT AS balance,
    kind = 'order' AND delta < 0 AND balance < 0 AS oversold
FROM movements m JOIN stocks s USING (store_id, product_id)
WHERE s.quantity IS NOT NULL
