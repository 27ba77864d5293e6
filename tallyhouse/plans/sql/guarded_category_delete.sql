WITH counted AS (
    SELECT category_id, count(product_id) AS product_count
    FROM categories LEFT JOIN products USING (category_id)
    GROUP BY ALL
),
targets AS (
    SELECT 'all' AS delete_set, * FROM counted
    UNION ALL
    SELECT 'unused', * FROM counted WHERE product_count = 0
)
SELECT
    *,
    max(product_count) OVER (PARTITION BY delete_set) = 0 AS deleted,
    if(deleted, NULL, 'Cannot delete category with associated products.') AS message
FROM targets
