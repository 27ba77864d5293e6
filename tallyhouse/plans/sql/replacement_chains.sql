WITH RECURSIVE links AS (
    SELECT product_id, arg_max(replacement_id, request_id) AS successor
    FROM discontinue_requests
    WHERE product_id IS NOT NULL AND replacement_id IS NOT NULL
    GROUP BY product_id
),
-- Walk backwards from the ends; whatever this never reaches is circular.
resolved AS (
    SELECT product_id, successor AS final_id, 1::BIGINT AS hops
    FROM links
    WHERE successor NOT IN (SELECT product_id FROM links)
    UNION ALL
    SELECT l.product_id, final_id, hops + 1
    FROM resolved r JOIN links l ON l.successor = r.product_id
)
SELECT product_id, final_id, hops, hops IS NULL AS circular
FROM links LEFT JOIN resolved USING (product_id)
