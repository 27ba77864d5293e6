SELECT
    1500::DECIMAL(10,2) AS threshold,
    count(*) AS product_count,
    'Products above 1500.00: ' || count(*) AS message
FROM products
WHERE list_price > 1500
