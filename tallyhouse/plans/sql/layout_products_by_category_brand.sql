SELECT 'category' AS lookup, * FROM products WHERE category_id = 1
UNION ALL
SELECT 'category_brand', * FROM products WHERE category_id = 1 AND brand_id = 5
