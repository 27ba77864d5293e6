SELECT
    row_number() OVER (ORDER BY created_at, customer_id) AS log_id,
    customer_id,
    'Welcome record added' AS action,
    created_at AS log_date
FROM customers
