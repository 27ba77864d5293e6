WITH spending AS (
    SELECT customer_id, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18,2) AS spend
    FROM customers
    LEFT JOIN sales_orders USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    spend AS total_spent,
    CASE
        WHEN spend > 5000 THEN 'Platinum'
        WHEN spend >= 3000 THEN 'Gold'
        WHEN spend BETWEEN 1000 AND 2999 THEN 'Silver'
        ELSE 'Bronze'
    END AS loyalty_tier
FROM spending
