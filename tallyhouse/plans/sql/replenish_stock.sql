WITH RECURSIVE visits AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY store_id) AS turn FROM stocks
),
walk AS (
    SELECT DISTINCT product_id, 1::BIGINT AS turn, 0::BIGINT AS gain FROM visits
    UNION ALL
    SELECT
        product_id,
        turn + 1,
        gain + CASE WHEN quantity + gain < 10 THEN 50 WHEN quantity + gain < 50 THEN 20 ELSE 0 END
    FROM walk JOIN visits USING (product_id, turn)
),
gains AS (SELECT product_id, max(gain) AS gain FROM walk GROUP BY product_id)
SELECT
    store_id,
    product_id,
    s.quantity + gain AS quantity,
    CASE WHEN s.quantity IS NOT NULL THEN gain END AS added
FROM stocks s JOIN gains USING (product_id)
