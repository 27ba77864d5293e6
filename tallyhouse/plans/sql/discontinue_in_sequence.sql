WITH RECURSIVE calls AS (
    SELECT DISTINCT request_id, product_id, replacement_id FROM discontinue_requests
),
-- The lines that start on one product travel together, from each call to the next that finds them.
journeys AS (
    SELECT
        count(*) AS line_count,
        (SELECT min(request_id) FROM calls c WHERE c.product_id = l.product_id) AS request_id
    FROM order_items l
    GROUP BY l.product_id
    UNION ALL
    SELECT
        line_count,
        (
            SELECT min(later.request_id)
            FROM calls later
            WHERE later.product_id = coalesce(c.replacement_id, c.product_id)
                AND later.request_id > c.request_id
        )
    FROM journeys JOIN calls c USING (request_id)
),
found AS (
    SELECT c.*, coalesce(sum(line_count), 0)::BIGINT AS line_count
    FROM calls c LEFT JOIN journeys USING (request_id)
    GROUP BY ALL
)
SELECT
    *,
    if(
        line_count > 0 AND replacement_id IS NULL,
        'Cannot discontinue, pending orders exist',
        'Product discontinued successfully'
    ) AS message
FROM found
