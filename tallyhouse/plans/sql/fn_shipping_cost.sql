WITH totals AS (
    SELECT order_id, sum(quantity * unit_price)::DECIMAL(18,2) AS order_total
    FROM sales_orders LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN order_total > 100 THEN 0
        WHEN order_total BETWEEN 50 AND 99 THEN 5.99
        ELSE 12.99
    END::DECIMAL(10,2) AS shipping
FROM totals
