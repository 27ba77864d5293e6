WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INTEGER AS month_offset,
        cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        coalesce(sum(quantity * unit_price), 0)::DECIMAL(18,2) AS total_spent
    FROM sales_orders JOIN members USING (customer_id) LEFT JOIN order_items USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (total_spent),
    active_customers / cohort_size AS retention,
    total_spent,
    sum(total_spent) OVER so_far::DECIMAL(18,2) AS cumulative_spent
FROM months
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
