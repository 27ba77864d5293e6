WITH gains AS (
    SELECT
        *,
        quantity::BIGINT + CASE
            WHEN quantity < 10 THEN 50
            WHEN quantity < 50 THEN 20
            ELSE 0
        END AS raised
    FROM stocks
)
SELECT store_id, product_id, raised AS quantity, raised - g.quantity AS added
FROM gains g
