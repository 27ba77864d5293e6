WITH sold AS (
    SELECT year(order_date)::INTEGER AS year, category_id, brand_id, order_id, quantity, unit_price
    FROM order_items JOIN sales_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE quantity * unit_price IS NOT NULL
)
SELECT
    (3 - grouping(year) - grouping(category_id) - grouping(brand_id))::INTEGER AS depth,
    year,
    category_id,
    brand_id,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
FROM sold
GROUP BY ROLLUP (year, category_id, brand_id)
HAVING count(*) > 0
