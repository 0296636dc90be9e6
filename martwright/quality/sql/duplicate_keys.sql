SELECT *, count(*) AS occurrences FROM (
    SELECT 'export_orders', order_id FROM export_orders
    UNION ALL SELECT 'export_customers', customer_id FROM export_customers
    UNION ALL SELECT 'order_items', order_id || '|' || order_item_id FROM src_order_items
    UNION ALL SELECT 'review_id', review_id FROM newest_order_reviews
) AS candidates(check_name, key_value)
GROUP BY ALL
HAVING count(*) > 1
