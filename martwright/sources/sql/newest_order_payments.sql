-- Each key's newest version.
SELECT * FROM src_order_payments
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC) = 1
