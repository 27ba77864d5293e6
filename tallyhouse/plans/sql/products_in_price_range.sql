SELECT product_id, product_name, list_price, brand_id, category_id
FROM products
WHERE list_price BETWEEN 300 AND 800
