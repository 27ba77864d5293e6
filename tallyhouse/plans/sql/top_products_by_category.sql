WITH sold AS (
    SELECT
        product_id,
        year(order_date)::INTEGER AS year,
        sum(quantity)::BIGINT AS units,
        sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
    FROM order_items JOIN sales_orders USING (order_id)
    WHERE order_date IS NOT NULL AND quantity * unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    category_id,
    year,
    row_number()
        OVER (PARTITION BY category_id, year ORDER BY total_sales DESC, product_id)::INTEGER
        AS position,
    product_id,
    product_name,
    units,
    total_sales
FROM sold JOIN products USING (product_id)
WHERE category_id IS NOT NULL
QUALIFY position <= 10
