SELECT product_id, brand_name, lower(category) AS category,
    READ_INTEGER(price_cents) AS list_price_cents, READ_FLAG(is_swag) AS is_swag
FROM products
