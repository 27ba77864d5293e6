WITH RECURSIVE shelves AS (
    SELECT product_id, list(quantity ORDER BY store_id) AS held, min(quantity) AS lowest
    FROM stocks
    GROUP BY product_id
),
-- One row per visit; the visits go on in circles while any row is low.
walk AS (
    SELECT product_id, 0::BIGINT AS visits, 0::BIGINT AS gain FROM shelves
    UNION ALL
    SELECT
        product_id,
        visits + 1,
        gain + CASE
            WHEN held[visits % len(held) + 1] + gain < 10 THEN 50
            WHEN held[visits % len(held) + 1] + gain < 50 THEN 20
            ELSE 0
        END
    FROM walk JOIN shelves USING (product_id)
    WHERE lowest + gain < 50
),
gains AS (
    SELECT product_id, max(gain) AS gain, max(ceil(visits / len(held)))::BIGINT AS passes
    FROM walk JOIN shelves USING (product_id)
    GROUP BY product_id
)
SELECT store_id, product_id, quantity + gain AS quantity, passes
FROM stocks JOIN gains USING (product_id)
