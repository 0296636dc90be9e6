-- Each key's newest version.
SELECT * FROM src_order_items
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC) = 1
