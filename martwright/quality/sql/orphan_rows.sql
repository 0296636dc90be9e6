SELECT *, count(*) AS child_rows FROM (
    SELECT 'order_items', 'order_id', order_id FROM stg_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM stg_payments ANTI JOIN src_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM stg_reviews ANTI JOIN src_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id
    FROM stg_order_items ANTI JOIN src_products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM stg_order_items ANTI JOIN src_sellers USING (seller_id)
    UNION ALL SELECT 'orders', 'customer_unique_id', customer_unique_id
    FROM stg_orders ANTI JOIN src_customers USING (customer_unique_id)
) AS orphans(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
