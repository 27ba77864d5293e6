WITH weeks (run, first_day, next_day) AS (
    VALUES
        (1, DATE '-infinity', DATE '2026-01-08'),
        (2, DATE '2026-01-08', DATE '2026-01-15'),
        (3, DATE '2026-01-15', DATE '2026-01-22'),
        (4, DATE '2026-01-22', DATE 'infinity')
),
prices AS (
    SELECT run, product_id, new_price
    FROM product_updates JOIN weeks ON changed_at < next_day
    WHERE list_contains(updated_columns, 'list_price')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, product_id ORDER BY changed_at DESC, update_id DESC
    )
),
checked AS (
    SELECT DISTINCT
        request_id,
        requested_at,
        weeks.run,
        if(prices.run IS NULL, p.list_price, new_price) AS price,
        CASE
            WHEN c.customer_id IS NULL THEN 'Error: unknown customer'
            WHEN p.product_id IS NULL THEN 'Error: unknown product'
            WHEN r.quantity IS NULL THEN 'Error: missing quantity'
        END AS message
    FROM order_requests r
    JOIN weeks ON requested_at >= first_day AND requested_at < next_day
    LEFT JOIN customers c ON c.customer_id = r.customer_id
    LEFT JOIN products p ON p.product_id = r.product_id
    LEFT JOIN prices ON prices.product_id = r.product_id AND prices.run = weeks.run
),
placed AS (
    SELECT
        request_id,
        (SELECT coalesce(max(order_id), 0) FROM sales_orders)
            + row_number() OVER (ORDER BY run, request_id) AS order_id,
        row_number() OVER (ORDER BY run, requested_at, request_id) AS audit_id,
        price AS unit_price
    FROM checked
    WHERE message IS NULL
)
SELECT request_id, run, order_id, audit_id, unit_price, message
FROM checked LEFT JOIN placed USING (request_id)
