WITH calls AS (
    SELECT
        *,
        CASE
            WHEN restock_qty IS NULL THEN 'Invalid request'
            WHEN quantity IS NULL THEN 'Product not found'
            ELSE 'Success'
        END AS status
    FROM (SELECT DISTINCT * FROM restock_requests) LEFT JOIN stocks USING (store_id, product_id)
)
SELECT
    request_id,
    store_id,
    product_id,
    (quantity + sum(restock_qty) OVER so_far - restock_qty)::BIGINT AS old_qty,
    (quantity + sum(restock_qty) OVER so_far)::BIGINT AS new_qty,
    status
FROM calls
WINDOW so_far AS (PARTITION BY status, store_id, product_id ORDER BY request_id)
