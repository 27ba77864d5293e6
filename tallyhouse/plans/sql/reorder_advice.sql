WITH advised AS (
    SELECT
        store_id,
        product_id,
        quantity,
        CASE
            WHEN quantity < 5 AND category_id = 1 THEN 20
            WHEN quantity < 5 AND category_id = 2 THEN 10
            WHEN quantity BETWEEN 5 AND 10 THEN 5
            ELSE 0
        END AS units
    FROM stocks JOIN products USING (product_id)
)
SELECT * EXCLUDE (units), if(units > 0, 'Reorder ' || units, 'Sufficient Stock') AS action
FROM advised
