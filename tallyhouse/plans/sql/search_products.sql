WITH typed AS (
    SELECT search_id, string_split(lower(coalesce(sort_text, 'product_name')), ',') AS parts
    FROM product_searches
),
terms AS (
    SELECT
        search_id,
        generate_subscripts(parts, 1) AS nth,
        list_filter(string_split(unnest(parts), ' '), lambda word: word <> '') AS words
    FROM typed
),
valid AS (
    SELECT search_id
    FROM terms
    GROUP BY search_id
    HAVING bool_and(
        coalesce(words[1], '')
            IN ('product_id', 'product_name', 'brand_id', 'category_id', 'list_price')
        AND words[2:] IN ([], ['asc'], ['desc'])
    )
),
hits AS (
    SELECT s.search_id, p.*
    FROM product_searches s
    SEMI JOIN valid USING (search_id)
    JOIN products p
        ON (name_text IS NULL OR lower(product_name) LIKE '%' || lower(name_text) || '%')
        AND (s.category_id IS NULL OR s.category_id = p.category_id)
        AND (min_price IS NULL OR list_price >= min_price)
        AND (max_price IS NULL OR list_price <= max_price)
),
-- Each product's rank under each column, so that any sort becomes a list of numbers.
ranks AS (
    UNPIVOT (
        SELECT
            p.product_id AS id,
            rank() OVER (ORDER BY p.product_id) AS product_id,
            rank() OVER (ORDER BY lower(p.product_name) NULLS FIRST) AS product_name,
            rank() OVER (ORDER BY p.brand_id NULLS FIRST) AS brand_id,
            rank() OVER (ORDER BY p.category_id NULLS FIRST) AS category_id,
            rank() OVER (ORDER BY p.list_price NULLS FIRST) AS list_price
        FROM products p
    )
    ON product_id, product_name, brand_id, category_id, list_price
    INTO NAME sort_column VALUE place
),
sort_keys AS (
    SELECT
        search_id,
        product_id,
        list(if(words[2] = 'desc', -place, place) ORDER BY nth) AS sort_key
    FROM hits JOIN terms USING (search_id) JOIN ranks ON id = product_id AND sort_column = words[1]
    GROUP BY ALL
)
SELECT
    search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY sort_key, product_id) AS position,
    product_id,
    product_name,
    brand_id,
    category_id,
    list_price
FROM hits JOIN sort_keys USING (search_id, product_id)
