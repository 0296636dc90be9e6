WITH everybody AS (
    SELECT customer_unique_id, count(DISTINCT zip_code_prefix) > 1 AS moved FROM src_customers GROUP BY ALL
), people AS (
    SELECT * FROM everybody WHERE moved
    UNION ALL (SELECT * FROM everybody WHERE NOT moved ORDER BY md5('7|' || customer_unique_id) LIMIT 1500)
), kept AS (
    SELECT order_id FROM newest_orders SEMI JOIN people USING (customer_unique_id)
), items AS (
    SELECT * FROM newest_order_items SEMI JOIN kept USING (order_id)
)
SELECT 'customers' AS table_name, customer_unique_id AS row_key FROM people
UNION ALL SELECT 'orders', order_id FROM kept
UNION ALL SELECT 'order_items', order_id || '|' || order_item_id FROM items
UNION ALL SELECT 'order_payments', order_id || '|' || payment_sequential
    FROM newest_order_payments SEMI JOIN kept USING (order_id)
UNION ALL SELECT 'order_reviews', review_id || '|' || order_id FROM newest_order_reviews SEMI JOIN kept USING (order_id)
UNION ALL SELECT 'products', product_id FROM newest_products SEMI JOIN items USING (product_id)
UNION ALL SELECT 'sellers', seller_id FROM newest_sellers SEMI JOIN items USING (seller_id)
UNION ALL SELECT 'category_translation', category_name FROM newest_category_translation
