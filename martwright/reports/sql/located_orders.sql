-- Each order with the state of its address at purchase.
SELECT o.*, state, address_effective_at IS NOT NULL AS has_address
FROM order_figures AS o JOIN order_address_at_purchase USING (order_id)
