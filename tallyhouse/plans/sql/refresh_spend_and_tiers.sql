WITH spending AS (
    SELECT customer_id, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18,2) AS spend
    FROM customers
    LEFT JOIN sales_orders USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
),
tiers AS (
    SELECT
        *,
        CASE
            WHEN spend >= 10000 THEN 'Platinum'
            WHEN spend >= 5000 THEN 'Gold'
            WHEN spend >= 1000 THEN 'Silver'
            ELSE 'Bronze'
        END AS tier
    FROM spending
)
SELECT
    customer_id,
    c.total_spent AS old_total,
    spend AS total_spent,
    c.loyalty_tier AS old_tier,
    tier AS loyalty_tier,
    c.loyalty_tier IS DISTINCT FROM tier AS tier_changed
FROM customers c JOIN tiers USING (customer_id)
