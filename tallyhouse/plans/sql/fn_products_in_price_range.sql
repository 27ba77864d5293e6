SELECT search_id, product_id, product_name, list_price, brand_id, p.category_id
FROM product_searches JOIN products p ON list_price BETWEEN min_price AND max_price
