WITH RECURSIVE delivered AS (
    SELECT store_id, product_id, sum(restock_qty) AS units, count(*) AS calls
    FROM (SELECT DISTINCT * FROM restock_requests)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND restock_qty IS NOT NULL
    GROUP BY ALL
),
restocked AS (
    SELECT
        store_id,
        product_id,
        if(calls IS NULL, quantity, coalesce(quantity, 0) + units) AS quantity
    FROM stocks FULL JOIN delivered USING (store_id, product_id)
),
placed AS (
    SELECT DISTINCT *
    FROM order_requests
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
    WHERE quantity IS NOT NULL
),
lowered AS (
    SELECT store_id, product_id, (s.quantity - coalesce(sum(p.quantity), 0))::BIGINT AS quantity
    FROM restocked s LEFT JOIN placed p USING (store_id, product_id)
    GROUP BY store_id, product_id, s.quantity
),
visits AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY store_id) AS turn FROM lowered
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
gains AS (SELECT product_id, max(gain) AS gain FROM walk GROUP BY product_id),
retired AS (
    SELECT product_id FROM discontinue_requests
    EXCEPT SELECT product_id FROM order_items
    EXCEPT SELECT product_id FROM placed
)
SELECT store_id, product_id, quantity + gain AS quantity
FROM lowered JOIN gains USING (product_id) ANTI JOIN retired USING (product_id)
