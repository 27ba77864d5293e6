WITH counted AS (
    SELECT DISTINCT
        request_id,
        product_id,
        (SELECT count(*) FROM order_items l WHERE l.product_id = r.product_id) AS line_count
    FROM discontinue_requests r
)
SELECT
    *,
    if(
        line_count > 0,
        'Cannot discontinue product, pending orders exist.',
        'Product discontinued successfully.'
    ) AS message
FROM counted
