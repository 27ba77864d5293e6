SELECT
    row_number() OVER (ORDER BY created_at, order_id) AS audit_id,
    order_id,
    customer_id,
    store_id,
    staff_id,
    order_date,
    created_at AS audit_timestamp
FROM sales_orders
