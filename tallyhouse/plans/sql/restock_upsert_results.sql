WITH calls AS (
    SELECT DISTINCT
        *,
        store_id IS NOT NULL AND product_id IS NOT NULL AND restock_qty IS NOT NULL AS success
    FROM restock_requests
),
applied AS (
    SELECT
        *,
        coalesce(quantity, 0)
            + sum(restock_qty) OVER (PARTITION BY store_id, product_id ORDER BY request_id)::BIGINT
            AS new_qty
    FROM calls LEFT JOIN stocks USING (store_id, product_id)
    WHERE success
)
SELECT
    request_id,
    store_id,
    product_id,
    coalesce(lag(new_qty) OVER (PARTITION BY store_id, product_id ORDER BY request_id), quantity)
        AS old_qty,
    new_qty,
    success
FROM applied
UNION ALL
SELECT request_id, store_id, product_id, NULL, NULL, success FROM calls WHERE NOT success
