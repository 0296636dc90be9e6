-- Each key's newest version.
SELECT * FROM src_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
