WITH pairs AS (
    SELECT store_id, product_id FROM stocks
    UNION
    SELECT store_id, product_id FROM order_requests
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    store_id,
    product_id,
    quantity,
    CASE
        WHEN quantity > 20 THEN 'Well stocked'
        WHEN quantity >= 10 THEN 'Moderate stock'
        ELSE 'Low stock - reorder needed'
    END AS status
FROM pairs LEFT JOIN stocks USING (store_id, product_id)
