WITH entries AS (
    SELECT
        product_id,
        row_number() OVER (ORDER BY product_id) AS history_id,
        list_price AS old_price,
        round(list_price * 0.90, 2)::DECIMAL(10,2) AS new_price,
        TIMESTAMP '2026-01-01 09:00:00' AS change_date,
        'svc_repricer' AS changed_by
    FROM products
    WHERE category_id = 1
)
SELECT
    product_id,
    category_id,
    if(history_id IS NULL, list_price, new_price) AS list_price,
    entries.* EXCLUDE (product_id)
FROM products LEFT JOIN entries USING (product_id)
