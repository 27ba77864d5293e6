WITH spending AS (
    SELECT customer_id, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18,2) AS spend
    FROM customers
    LEFT JOIN sales_orders USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT
    CASE
        WHEN spend > 5000 THEN 'Platinum'
        WHEN spend >= 3000 THEN 'Gold'
        WHEN spend BETWEEN 1000 AND 2999 THEN 'Silver'
        ELSE 'Bronze'
    END AS report_tier,
    CASE
        WHEN total_spent >= 10000 THEN 'Platinum'
        WHEN total_spent >= 5000 THEN 'Gold'
        WHEN total_spent >= 1000 THEN 'Silver'
        ELSE 'Bronze'
    END AS assigned_tier,
    count(*) AS customer_count,
    sum(spend)::DECIMAL(18,2) AS computed_spend
FROM customers JOIN spending USING (customer_id)
GROUP BY ALL
