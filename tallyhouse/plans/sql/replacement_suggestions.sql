WITH leaving AS (FROM products SEMI JOIN discontinue_requests USING (product_id)),
staying AS (FROM products ANTI JOIN discontinue_requests USING (product_id))
SELECT
    l.product_id,
    l.category_id,
    l.list_price,
    s.product_id AS suggested_id,
    s.list_price AS suggested_price
FROM leaving l
LEFT JOIN staying s ON s.category_id = l.category_id AND s.list_price - l.list_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.product_id ORDER BY abs(s.list_price - l.list_price), s.product_id
) = 1
