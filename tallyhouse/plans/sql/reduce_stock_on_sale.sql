SELECT
    store_id,
    product_id,
    (s.quantity - coalesce(sum(l.quantity), 0))::BIGINT AS quantity,
    coalesce(sum(l.quantity), 0)::BIGINT AS units_sold
FROM stocks s LEFT JOIN order_items l USING (store_id, product_id)
GROUP BY store_id, product_id, s.quantity
