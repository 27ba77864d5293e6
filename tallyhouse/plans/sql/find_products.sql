SELECT product_id, product_name, brand_id, category_id, list_price
FROM products
WHERE contains(lower(product_name), 'tent') AND list_price BETWEEN 50 AND 800
ORDER BY list_price DESC, product_id
