WITH assignments AS (
    SELECT DISTINCT * FROM product_updates WHERE list_contains(updated_columns, 'list_price')
),
prices AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from, old_price AS list_price
    FROM assignments
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, update_id) = 1
    UNION ALL
    SELECT product_id, changed_at, new_price
    FROM assignments
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT *
    FROM prices
    QUALIFY valid_from IS NULL OR list_price IS DISTINCT FROM
        lag(list_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    product_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to,
    list_price
FROM starts
