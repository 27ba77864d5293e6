WITH priced AS (
    SELECT
        order_id,
        quantity * unit_price AS amount,
        CASE
            WHEN quantity BETWEEN 1 AND 2 THEN 0
            WHEN quantity BETWEEN 3 AND 5 THEN 5
            WHEN quantity BETWEEN 6 AND 9 THEN 10
            ELSE 15
        END AS pct
    FROM order_items
    WHERE amount IS NOT NULL
),
sums AS (
    SELECT
        order_id,
        customer_id,
        sum(amount)::DECIMAL(18,2) AS gross,
        sum(round(amount * pct * 0.01, 2))::DECIMAL(18,2) AS discount
    FROM sales_orders JOIN priced USING (order_id)
    GROUP BY ALL
)
SELECT
    *,
    (gross - discount)::DECIMAL(18,2) AS net,
    CASE
        WHEN net > 100 THEN 0
        WHEN net BETWEEN 50 AND 99 THEN 5.99
        ELSE 12.99
    END::DECIMAL(10,2) AS shipping,
    (net + shipping)::DECIMAL(18,2) AS invoice_total
FROM sums
