WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    WHERE product_id IS NOT NULL AND quantity > 0
),
occurrences AS (
    SELECT order_id, [product_id] AS product_ids
    FROM held
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 20
    UNION ALL
    SELECT order_id, list_append(o.product_ids, product_id)
    FROM occurrences o JOIN held USING (order_id)
    WHERE product_id > o.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY o.product_ids, product_id) >= 20
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(product_ids) >= 2
GROUP BY ALL
