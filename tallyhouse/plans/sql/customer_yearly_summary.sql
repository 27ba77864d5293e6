WITH sums AS (
    SELECT
        customer_id,
        year(order_date)::INTEGER AS year,
        count(DISTINCT order_id) AS total_orders,
        sum(quantity * unit_price)::DECIMAL(18,2) AS total_spent,
        count(quantity * unit_price) AS n
    FROM sales_orders JOIN order_items USING (order_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n),
    -- DuckDB averages decimals as doubles, so the mean is taken in whole cents.
    (sign(total_spent) * ((abs(total_spent * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(18,2)
        AS avg_order_value
FROM sums
