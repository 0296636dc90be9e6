SELECT * EXCLUDE (customer_id, customer_unique_id, updated_at) FROM storefront_order_feed
WHERE updated_at <= '2018-09-01'
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id)
