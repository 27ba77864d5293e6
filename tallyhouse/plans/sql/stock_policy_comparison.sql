WITH wanted AS (
    SELECT
        store_id,
        list_price,
        greatest(ceil((5.0 - quantity) / 10), 0)::BIGINT * 10 AS top_up,
        CASE
            WHEN quantity < 5 AND category_id = 1 THEN 20
            WHEN quantity < 5 AND category_id = 2 THEN 10
            WHEN quantity BETWEEN 5 AND 10 THEN 5
            ELSE 0
        END AS advice,
        CASE
            WHEN quantity < 10 THEN 50
            WHEN quantity < 50 THEN 20
            ELSE 0
        END AS replenish
    FROM stocks JOIN products USING (product_id)
    WHERE quantity IS NOT NULL
)
SELECT
    store_id,
    policy,
    count(*) FILTER (n > 0) AS rows_ordered,
    sum(n)::BIGINT AS units,
    sum(n * coalesce(list_price, 0))::DECIMAL(18,2) AS list_value
FROM wanted UNPIVOT (n FOR policy IN (top_up, advice, replenish))
GROUP BY ALL
