WITH retired AS (
    SELECT product_id FROM discontinue_requests EXCEPT SELECT product_id FROM order_items
)
SELECT
    category_id,
    category_name,
    count(p.product_id) AS products_before,
    count(p.product_id) - count(r.product_id) AS products_after,
    products_after = 0 AS deleted
FROM categories
LEFT JOIN products p USING (category_id)
LEFT JOIN retired r ON r.product_id = p.product_id
GROUP BY category_id, category_name
