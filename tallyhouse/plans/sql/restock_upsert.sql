WITH delivered AS (
    SELECT store_id, product_id, sum(restock_qty) AS units, count(*) AS calls
    FROM (SELECT DISTINCT * FROM restock_requests)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND restock_qty IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id,
    product_id,
    if(calls IS NULL, s.quantity, coalesce(s.quantity, 0) + units)::BIGINT AS quantity,
    CASE
        WHEN s.store_id IS NULL THEN 'inserted'
        WHEN calls IS NULL THEN 'untouched'
        ELSE 'updated'
    END AS outcome
FROM stocks s FULL JOIN delivered USING (store_id, product_id)
