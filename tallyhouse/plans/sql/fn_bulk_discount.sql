SELECT DISTINCT
    request_id,
    quantity,
    CASE
        WHEN quantity BETWEEN 1 AND 2 THEN 0
        WHEN quantity BETWEEN 3 AND 5 THEN 5
        WHEN quantity BETWEEN 6 AND 9 THEN 10
        ELSE 15
    END AS discount_pct
FROM order_requests
