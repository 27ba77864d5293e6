SELECT customer_id, email, total_spent, loyalty_tier, created_at
FROM customers
WHERE lower(rtrim(email, ' ')) = 'noemail@shop.example'
