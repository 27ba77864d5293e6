-- Each band's lowest and highest price.
WITH bands (band, low, high) AS (
    VALUES ('Budget', -99999999.99, 299.99), ('Mid-Range', 300, 800), ('Premium', 801, 2000)
)
SELECT product_id, product_name, list_price, coalesce(band, 'Luxury') AS price_category
FROM products LEFT JOIN bands ON list_price BETWEEN low AND high
