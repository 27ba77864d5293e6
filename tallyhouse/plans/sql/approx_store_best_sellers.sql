SELECT
    store_id,
    product_id,
    sum(count(*)) OVER (PARTITION BY store_id)::BIGINT AS store_lines,
    count(*) AS line_estimate
FROM order_items
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
QUALIFY line_estimate * 100 >= store_lines
