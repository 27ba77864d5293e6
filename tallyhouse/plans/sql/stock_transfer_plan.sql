WITH givers AS (
    SELECT
        product_id,
        store_id,
        quantity::BIGINT - 50 AS spare,
        sum(spare) OVER (PARTITION BY product_id ORDER BY quantity DESC, store_id) AS reach
    FROM stocks
    WHERE quantity > 50
),
takers AS (
    SELECT
        product_id,
        store_id,
        10 - quantity::BIGINT AS need,
        sum(need) OVER (PARTITION BY product_id ORDER BY quantity, store_id) AS reach
    FROM stocks
    WHERE quantity < 10
)
SELECT
    product_id,
    g.store_id AS from_store_id,
    t.store_id AS to_store_id,
    (least(g.reach, t.reach) - greatest(g.reach - spare, t.reach - need))::BIGINT AS units
FROM givers g JOIN takers t USING (product_id)
WHERE units > 0
