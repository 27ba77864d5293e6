WITH assignments AS (
    SELECT DISTINCT * FROM product_updates WHERE list_contains(updated_columns, 'list_price')
),
prices AS (
    SELECT product_id, DATE '0001-01-01' AS since, list_price
    FROM products ANTI JOIN assignments USING (product_id)
    UNION ALL
    SELECT product_id, DATE '0001-01-01', old_price
    FROM assignments
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, update_id) = 1
    UNION ALL
    SELECT product_id, changed_at::DATE, new_price
    FROM assignments
    QUALIFY row_number() OVER (
        PARTITION BY product_id, changed_at::DATE ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
sold AS (
    SELECT product_id, order_date, quantity, unit_price
    FROM order_items JOIN sales_orders USING (order_id) SEMI JOIN products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity * unit_price IS NOT NULL
)
SELECT
    s.product_id,
    year(order_date)::INTEGER AS year,
    count(*) AS line_count,
    count(*) FILTER (unit_price < list_price) AS lines_below_list,
    sum(quantity * unit_price)::DECIMAL(18,2) AS paid_sales,
    sum(quantity * list_price)::DECIMAL(18,2) AS list_sales
FROM sold s ASOF JOIN prices p ON s.product_id = p.product_id AND order_date >= since
WHERE list_price IS NOT NULL
GROUP BY ALL
