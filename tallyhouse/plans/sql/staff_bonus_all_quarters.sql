WITH sold AS (
    SELECT
        staff_id,
        date_trunc('quarter', order_date)::DATE AS quarter_start,
        sum(quantity * unit_price)::DECIMAL(18,2) AS total_sales
    FROM sales_orders JOIN order_items USING (order_id) SEMI JOIN staff USING (staff_id)
    WHERE order_date IS NOT NULL AND quantity * unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (total_sales * CASE
        WHEN total_sales >= 5000 THEN 0.10
        WHEN total_sales BETWEEN 3000 AND 4999 THEN 0.05
        ELSE 0.02
    END)::DECIMAL(20,4) AS period_bonus,
    (total_sales * CASE
        WHEN total_sales >= 10000 THEN 0.10
        WHEN total_sales >= 5000 THEN 0.05
        ELSE 0.02
    END)::DECIMAL(20,4) AS quarter_bonus,
    rank() OVER (PARTITION BY quarter_start ORDER BY total_sales DESC) AS sales_rank
FROM sold
