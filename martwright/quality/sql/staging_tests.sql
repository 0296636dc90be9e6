SELECT *, if(failures = 0, 'pass', 'error') AS status FROM (
    SELECT 'stg_orders', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'stg_order_items', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_order_items QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) > 1)
    UNION ALL SELECT 'stg_payments', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_payments QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) > 1)
    UNION ALL SELECT 'stg_reviews', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_reviews QUALIFY count(*) OVER (PARTITION BY review_id, order_id) > 1)
    UNION ALL SELECT 'stg_products', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_products QUALIFY count(*) OVER (PARTITION BY product_id) > 1)
    UNION ALL SELECT 'stg_sellers', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM stg_sellers QUALIFY count(*) OVER (PARTITION BY seller_id) > 1)
    UNION ALL SELECT 'stg_orders', 'not_null', 'order_id', count(*)
    FROM stg_orders WHERE order_id IS NULL
    UNION ALL SELECT 'stg_orders', 'not_null', 'customer_unique_id', count(*)
    FROM stg_orders WHERE customer_unique_id IS NULL
    UNION ALL SELECT 'stg_orders', 'not_null', 'purchased_at', count(*)
    FROM stg_orders WHERE purchased_at IS NULL
    UNION ALL SELECT 'stg_orders', 'not_null', 'order_status', count(*)
    FROM stg_orders WHERE order_status IS NULL
    UNION ALL SELECT 'stg_order_items', 'not_null', 'order_id', count(*)
    FROM stg_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'stg_order_items', 'not_null', 'price', count(*)
    FROM stg_order_items WHERE price IS NULL
    UNION ALL SELECT 'stg_order_items', 'not_null', 'freight_value', count(*)
    FROM stg_order_items WHERE freight_value IS NULL
    UNION ALL SELECT 'stg_payments', 'not_null', 'payment_value', count(*)
    FROM stg_payments WHERE payment_value IS NULL
    UNION ALL SELECT 'stg_products', 'not_null', 'product_id', count(*)
    FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 'stg_products', 'not_null', 'category', count(*)
    FROM stg_products WHERE category IS NULL
    UNION ALL SELECT 'stg_sellers', 'not_null', 'seller_id', count(*)
    FROM stg_sellers WHERE seller_id IS NULL
    UNION ALL SELECT 'stg_sellers', 'not_null', 'state', count(*)
    FROM stg_sellers WHERE state IS NULL
    UNION ALL SELECT 'stg_order_items', 'non_negative', 'price', count(*)
    FROM stg_order_items WHERE price < 0
    UNION ALL SELECT 'stg_order_items', 'non_negative', 'freight_value', count(*)
    FROM stg_order_items WHERE freight_value < 0
    UNION ALL SELECT 'stg_payments', 'non_negative', 'payment_value', count(*)
    FROM stg_payments WHERE payment_value < 0
    UNION ALL SELECT 'stg_order_items', 'relationships', 'order_id', count(*)
    FROM stg_order_items WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM stg_orders)
    UNION ALL SELECT 'stg_payments', 'relationships', 'order_id', count(*)
    FROM stg_payments WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM stg_orders)
    UNION ALL SELECT 'stg_reviews', 'relationships', 'order_id', count(*)
    FROM stg_reviews WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM stg_orders)
    UNION ALL SELECT 'stg_order_items', 'relationships', 'product_id', count(*)
    FROM stg_order_items WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM stg_products)
    UNION ALL SELECT 'stg_order_items', 'relationships', 'seller_id', count(*)
    FROM stg_order_items WHERE seller_id IS NOT NULL
        AND seller_id NOT IN (SELECT seller_id FROM stg_sellers)
    UNION ALL SELECT 'stg_reviews', 'between', 'score', count(*)
    FROM stg_reviews WHERE score < 1 OR score > 5
    UNION ALL SELECT 'stg_orders', 'accepted_values', 'order_status', count(*)
    FROM stg_orders WHERE order_status
        NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
    UNION ALL SELECT 'stg_payments', 'accepted_values', 'payment_type', count(*)
    FROM stg_payments WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
) AS results(model, test, column_name, failures)
