-- Each key's newest version.
SELECT * FROM src_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC) = 1
