SELECT
    row_number() OVER (ORDER BY changed_at, update_id) AS history_id,
    update_id,
    product_id,
    old_price,
    new_price,
    changed_at AS change_date,
    changed_by
FROM (SELECT DISTINCT * FROM product_updates)
WHERE list_contains(updated_columns, 'list_price')
