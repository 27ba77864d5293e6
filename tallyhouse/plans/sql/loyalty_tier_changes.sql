WITH running AS (
    SELECT DISTINCT
        customer_id,
        order_date,
        sum(coalesce(quantity * unit_price, 0))
            OVER (PARTITION BY customer_id ORDER BY order_date)::DECIMAL(18,2) AS running_spend
    FROM sales_orders JOIN order_items USING (order_id) SEMI JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
),
tiers AS (
    SELECT
        *,
        CASE
            WHEN running_spend > 5000 THEN 'Platinum'
            WHEN running_spend >= 3000 THEN 'Gold'
            WHEN running_spend BETWEEN 1000 AND 2999 THEN 'Silver'
            ELSE 'Bronze'
        END AS new_tier
    FROM running
)
SELECT
    customer_id,
    order_date,
    running_spend,
    lag(new_tier, 1, 'Bronze') OVER (PARTITION BY customer_id ORDER BY order_date) AS old_tier,
    new_tier
FROM tiers
QUALIFY old_tier <> new_tier
