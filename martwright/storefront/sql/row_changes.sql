-- The distinct moments at which each row of the export appeared or changed.
WITH mentions AS (
    SELECT unnest(['products', 'sellers']) AS entity, unnest(typed[3:4]) AS entity_id, purchased_at
    FROM dated_lines WHERE dataset = 'order_items'
)
SELECT DISTINCT * FROM (
    SELECT 'orders', order_id, event_at FROM order_events
    UNION ALL SELECT dataset, typed[1] || '|' || typed[2], purchased_at FROM dated_lines
    UNION ALL SELECT 'order_reviews', review_id || '|' || order_id, unnest([visible_at, shown_at]) FROM review_moments
    UNION ALL SELECT 'customers', customer_unique_id, valid_from FROM address_history
    UNION ALL SELECT entity, entity_id, min(purchased_at)
    FROM mentions JOIN first_records ON dataset = entity AND typed[1] = entity_id GROUP BY ALL
    UNION ALL SELECT 'category_translation', product_category_name, (SELECT min(purchased_at) FROM csv_conform_orders)
    FROM export_category_translation
) AS changes(table_name, row_key, changed_at)
WHERE changed_at IS NOT NULL
