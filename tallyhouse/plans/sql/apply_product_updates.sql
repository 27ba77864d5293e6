WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, assigned) AS times
    FROM (SELECT DISTINCT *, unnest(updated_columns) AS assigned FROM product_updates)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, assigned ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT
    p.product_id,
    if(n.update_id IS NULL, product_name, n.new_name) AS product_name,
    brand_id,
    category_id,
    if(c.update_id IS NULL, list_price, c.new_price) AS list_price,
    coalesce(c.times, 0) AS price_assignments
FROM products p
LEFT JOIN latest n ON n.product_id = p.product_id AND n.assigned = 'product_name'
LEFT JOIN latest c ON c.product_id = p.product_id AND c.assigned = 'list_price'
