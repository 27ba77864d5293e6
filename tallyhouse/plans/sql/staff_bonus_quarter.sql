WITH sold AS (
    SELECT staff_id, sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
    FROM sales_orders JOIN order_items USING (order_id)
    WHERE date_trunc('quarter', order_date) = date_trunc('quarter', DATE '2025-11-15')
    GROUP BY ALL
)
SELECT
    staff_id,
    staff_name,
    total_sales,
    (total_sales * CASE
        WHEN total_sales >= 10000 THEN 0.10
        WHEN total_sales >= 5000 THEN 0.05
        ELSE 0.02
    END)::DECIMAL(20,4) AS bonus
FROM staff LEFT JOIN sold USING (staff_id)
