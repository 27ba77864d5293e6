WITH totals AS (SELECT order_id, sum(quantity * unit_price) AS total FROM order_items GROUP BY ALL)
SELECT
    store_id,
    lower(trim(order_status, ' ')) AS status,
    CASE
        WHEN order_date IS NULL THEN 'undated'
        WHEN DATE '2026-01-01' - order_date <= 7 THEN 'week'
        WHEN DATE '2026-01-01' - order_date <= 30 THEN 'month'
        ELSE 'older'
    END AS age_band,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    min(order_date) AS oldest_order_date,
    coalesce(sum(total), 0)::DECIMAL(18,2) AS open_value
FROM sales_orders LEFT JOIN totals USING (order_id)
WHERE status IN ('pending', 'processing')
GROUP BY ALL
