WITH spending AS (
    SELECT customer_id, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18,2) AS spend
    FROM customers
    LEFT JOIN sales_orders USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT
    lower(trim(email, ' ')) AS email_key,
    count(*) AS account_count,
    min(customer_id) AS first_customer_id,
    sum(spend)::DECIMAL(18,2) AS combined_spend,
    if(sum(spend) > 5000, 'VIP', 'Regular') AS status
FROM customers JOIN spending USING (customer_id)
WHERE trim(email, ' ') <> ''
GROUP BY email_key
HAVING count(*) >= 2
