WITH RECURSIVE weeks (run, first_day, next_day) AS (
    VALUES
        (1, DATE '-infinity', DATE '2026-01-08'),
        (2, DATE '2026-01-08', DATE '2026-01-15'),
        (3, DATE '2026-01-15', DATE '2026-01-22'),
        (4, DATE '2026-01-22', DATE 'infinity')
),
calls AS (
    SELECT DISTINCT * FROM restock_requests
    UNION ALL BY NAME
    SELECT DISTINCT *
    FROM order_requests
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
),
moved AS (
    SELECT run, store_id, product_id, sum(restock_qty) AS units_in, sum(quantity) AS units_out
    FROM calls JOIN weeks ON requested_at >= first_day AND requested_at < next_day
    GROUP BY ALL
),
books (run, store_id, product_id, opening, delivered, sold, topped_up, closing) AS (
    SELECT 0, store_id, product_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, quantity::BIGINT
    FROM stocks
    UNION ALL
    SELECT
        b.run + 1,
        b.store_id,
        b.product_id,
        b.closing,
        coalesce(units_in, 0) AS added,
        coalesce(units_out, 0) AS taken,
        10 * greatest(ceil((5 - (b.closing + added - taken)) / 10), 0)::BIGINT AS raised,
        b.closing + added - taken + raised
    FROM books b
    LEFT JOIN moved m
        ON (m.run, m.store_id, m.product_id) = (b.run + 1, b.store_id, b.product_id)
        AND b.closing IS NOT NULL
    WHERE b.run < 4
)
SELECT * FROM books WHERE run > 0
