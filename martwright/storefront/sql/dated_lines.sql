-- The loaded items and payments whose order has a purchase time.
SELECT dataset, typed, purchased_at
FROM first_records JOIN csv_conform_orders ON order_id = typed[1]
WHERE dataset IN ('order_items', 'order_payments') AND purchased_at IS NOT NULL
