WITH RECURSIVE raised AS (
    SELECT store_id, product_id, quantity::BIGINT AS quantity, 0::BIGINT AS top_ups FROM stocks
    UNION ALL
    SELECT store_id, product_id, quantity + 10, top_ups + 1 FROM raised WHERE quantity < 5
)
SELECT * FROM raised WHERE quantity >= 5 OR quantity IS NULL
