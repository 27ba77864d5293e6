WITH raised AS (
    SELECT *, quantity + greatest(ceil((5.0 - quantity) / 10), 0)::BIGINT * 10 AS topped_up
    FROM stocks
)
SELECT
    store_id,
    product_id,
    r.quantity AS old_quantity,
    CASE
        WHEN r.quantity > 20 THEN 'Well stocked'
        WHEN r.quantity >= 10 THEN 'Moderate stock'
        ELSE 'Low stock - reorder needed'
    END AS status,
    topped_up AS quantity,
    CASE
        WHEN product_id IN (SELECT product_id FROM products)
            THEN if(topped_up <= 10, 'Reorder 5', 'Sufficient Stock')
    END AS action
FROM raised r
