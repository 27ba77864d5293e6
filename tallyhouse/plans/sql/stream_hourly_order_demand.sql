SELECT
    store_id,
    date_trunc('hour', requested_at) AS hour_start,
    count(*) AS request_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * list_price), 0)::DECIMAL(18,2) AS list_value
FROM (SELECT DISTINCT * FROM order_requests) LEFT JOIN products USING (product_id)
GROUP BY ALL
