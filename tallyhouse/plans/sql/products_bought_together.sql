WITH held AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    WHERE product_id IS NOT NULL AND quantity > 0
),
holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT
    p.product_id,
    row_number() OVER (PARTITION BY p.product_id ORDER BY shared_orders DESC, other_id)::INTEGER
        AS position,
    other_id,
    shared_orders,
    shared_orders / mine.n AS confidence,
    confidence / (theirs.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p
JOIN holders mine ON mine.product_id = p.product_id
JOIN holders theirs ON theirs.product_id = p.other_id
QUALIFY position <= 5
