-- The rows of all eight feeds: key, money and times.
SELECT 'category_translation' AS table_name, category_name AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_category_translation
UNION ALL
SELECT 'customers' AS table_name, customer_unique_id AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_customers
UNION ALL
SELECT 'sellers' AS table_name, seller_id AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_sellers
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_products
UNION ALL
SELECT 'orders' AS table_name, order_id AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_orders
UNION ALL
SELECT 'order_items' AS table_name, concat_ws('|', order_id, order_item_id) AS row_key,
    price + freight_value AS amount, created_at, updated_at, committed_at
FROM src_order_items
UNION ALL
SELECT 'order_payments' AS table_name, concat_ws('|', order_id, payment_sequential) AS row_key,
    payment_value AS amount, created_at, updated_at, committed_at
FROM src_order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, concat_ws('|', review_id, order_id) AS row_key,
    NULL AS amount, created_at, updated_at, committed_at
FROM src_order_reviews
