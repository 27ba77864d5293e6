WITH sold AS (
    SELECT
        l.store_id,
        l.product_id,
        sum(quantity) FILTER (order_date BETWEEN '2025-10-01' AND '2025-12-31') AS units,
        max(order_date) AS last_sale_date
    FROM order_items l JOIN sales_orders USING (order_id)
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT
    store_id,
    product_id,
    quantity,
    coalesce(units, 0)::BIGINT AS units_sold,
    last_sale_date,
    if(quantity < 0, 0, quantity)::DOUBLE * 92 / units AS days_of_cover
FROM stocks LEFT JOIN sold USING (store_id, product_id)
