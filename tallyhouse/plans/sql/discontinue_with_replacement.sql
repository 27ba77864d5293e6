WITH calls AS (SELECT DISTINCT request_id, product_id, replacement_id FROM discontinue_requests),
facts AS (
    SELECT
        *,
        (SELECT count(*) FROM calls o WHERE o.product_id = c.product_id) AS named,
        (SELECT count(*) FROM order_items l WHERE l.product_id = c.product_id) AS line_count,
        (SELECT count(*) FROM stocks s WHERE s.product_id = c.product_id) AS stock_rows,
        EXISTS (FROM products p WHERE p.product_id = c.replacement_id)
            AND NOT EXISTS (FROM calls o WHERE o.product_id = c.replacement_id) AS stays
    FROM calls c
),
verdicts AS (
    SELECT
        *,
        named = 1 AND (replacement_id IS NULL OR stays) AS is_valid,
        is_valid AND (line_count = 0 OR stays) AS is_done
    FROM facts
)
SELECT
    request_id,
    product_id,
    replacement_id,
    if(is_done, line_count, 0) AS lines_moved,
    if(is_done, stock_rows, 0) AS stock_rows_deleted,
    CASE
        WHEN is_done THEN 'Product discontinued successfully'
        WHEN is_valid THEN 'Cannot discontinue, pending orders exist'
        ELSE 'Invalid request'
    END AS message
FROM verdicts
