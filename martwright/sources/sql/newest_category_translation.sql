-- Each key's newest version.
SELECT * FROM src_category_translation
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY updated_at DESC) = 1
