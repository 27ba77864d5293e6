WITH sold AS (
    SELECT staff_id, sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
    FROM sales_orders JOIN order_items USING (order_id)
    WHERE order_date BETWEEN '2025-10-01' AND '2025-12-31'
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN total_sales >= 5000 THEN 0.10
        WHEN total_sales BETWEEN 3000 AND 4999 THEN 0.05
        ELSE 0.02
    END::DECIMAL(5,2) AS bonus_rate,
    (total_sales * bonus_rate)::DECIMAL(20,4) AS bonus_amount
FROM sold
