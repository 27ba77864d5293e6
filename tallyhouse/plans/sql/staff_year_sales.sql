WITH sold AS (
    SELECT staff_id, sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
    FROM sales_orders JOIN order_items USING (order_id)
    WHERE year(order_date) = 2017
    GROUP BY ALL
)
SELECT
    staff_id,
    2017 AS year,
    total_sales,
    'Staff ' || staff_id || ' Total Sales in 2017: ' || total_sales AS message
FROM staff LEFT JOIN sold USING (staff_id)
