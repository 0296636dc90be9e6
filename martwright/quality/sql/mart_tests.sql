SELECT *, if(failures = 0, 'pass', 'error') AS status FROM (
    SELECT 'dim_date', 'unique', 'date_key', count(*)
    FROM (SELECT 1 FROM calendar_days QUALIFY count(*) OVER (PARTITION BY date_key) > 1)
    UNION ALL SELECT 'dim_date', 'not_null', 'date_key', count(*)
    FROM calendar_days WHERE date_key IS NULL
    UNION ALL SELECT 'dim_date', 'unique', 'date', count(*)
    FROM (SELECT 1 FROM calendar_days QUALIFY count(*) OVER (PARTITION BY date) > 1)
    UNION ALL SELECT 'dim_date', 'not_null', 'date', count(*)
    FROM calendar_days WHERE date IS NULL
    UNION ALL SELECT 'dim_customer', 'unique', 'customer_sk', count(*)
    FROM (SELECT 1 FROM dim_customer QUALIFY count(*) OVER (PARTITION BY customer_sk) > 1)
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_sk', count(*)
    FROM dim_customer WHERE customer_sk IS NULL
    UNION ALL SELECT 'dim_product', 'unique', 'product_sk', count(*)
    FROM (SELECT 1 FROM dim_product QUALIFY count(*) OVER (PARTITION BY product_sk) > 1)
    UNION ALL SELECT 'dim_product', 'not_null', 'product_sk', count(*)
    FROM dim_product WHERE product_sk IS NULL
    UNION ALL SELECT 'dim_product', 'unique', 'product_id', count(*)
    FROM (SELECT 1 FROM dim_product QUALIFY count(*) OVER (PARTITION BY product_id) > 1)
    UNION ALL SELECT 'dim_product', 'not_null', 'product_id', count(*)
    FROM dim_product WHERE product_id IS NULL
    UNION ALL SELECT 'dim_seller', 'unique', 'seller_sk', count(*)
    FROM (SELECT 1 FROM dim_seller QUALIFY count(*) OVER (PARTITION BY seller_sk) > 1)
    UNION ALL SELECT 'dim_seller', 'not_null', 'seller_sk', count(*)
    FROM dim_seller WHERE seller_sk IS NULL
    UNION ALL SELECT 'dim_seller', 'unique', 'seller_id', count(*)
    FROM (SELECT 1 FROM dim_seller QUALIFY count(*) OVER (PARTITION BY seller_id) > 1)
    UNION ALL SELECT 'dim_seller', 'not_null', 'seller_id', count(*)
    FROM dim_seller WHERE seller_id IS NULL
    UNION ALL SELECT 'fct_orders', 'unique', 'order_id', count(*)
    FROM (SELECT 1 FROM fct_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'fct_orders', 'not_null', 'order_id', count(*)
    FROM fct_orders WHERE order_id IS NULL
    UNION ALL SELECT 'fct_order_items', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM fct_order_items QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) > 1)
    UNION ALL SELECT 'fct_payments', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM fct_payments QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) > 1)
    UNION ALL SELECT 'fct_reviews', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM fct_reviews QUALIFY count(*) OVER (PARTITION BY review_id, order_id) > 1)
    UNION ALL SELECT 'mart_seller_monthly', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM mart_seller_monthly QUALIFY count(*) OVER (PARTITION BY seller_id, month) > 1)
    UNION ALL SELECT 'mart_customer_cohorts', 'unique', 'key', count(*)
    FROM (SELECT 1 FROM mart_customer_cohorts QUALIFY count(*) OVER (PARTITION BY cohort_month, months_since_first) > 1)
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_unique_id', count(*)
    FROM dim_customer WHERE customer_unique_id IS NULL
    UNION ALL SELECT 'dim_customer', 'not_null', 'state', count(*)
    FROM dim_customer WHERE state IS NULL
    UNION ALL SELECT 'fct_orders', 'not_null', 'customer_order_number', count(*)
    FROM fct_orders WHERE customer_order_number IS NULL
    UNION ALL SELECT 'fct_orders', 'not_null', 'customer_sk', count(*)
    FROM fct_orders WHERE customer_sk IS NULL
    UNION ALL SELECT 'fct_orders', 'not_null', 'purchase_date_key', count(*)
    FROM fct_orders WHERE purchase_date_key IS NULL
    UNION ALL SELECT 'fct_orders', 'not_null', 'gross_revenue', count(*)
    FROM fct_orders WHERE gross_revenue IS NULL
    UNION ALL SELECT 'fct_orders', 'not_null', 'payment_value', count(*)
    FROM fct_orders WHERE payment_value IS NULL
    UNION ALL SELECT 'fct_order_items', 'not_null', 'product_sk', count(*)
    FROM fct_order_items WHERE product_sk IS NULL
    UNION ALL SELECT 'fct_order_items', 'not_null', 'seller_sk', count(*)
    FROM fct_order_items WHERE seller_sk IS NULL
    UNION ALL SELECT 'fct_order_items', 'not_null', 'item_revenue', count(*)
    FROM fct_order_items WHERE item_revenue IS NULL
    UNION ALL SELECT 'fct_orders', 'relationships', 'customer_sk', count(*)
    FROM fct_orders WHERE customer_sk IS NOT NULL
        AND customer_sk NOT IN (SELECT customer_sk FROM dim_customer)
    UNION ALL SELECT 'fct_orders', 'relationships', 'purchase_date_key', count(*)
    FROM fct_orders WHERE purchase_date_key IS NOT NULL
        AND purchase_date_key NOT IN (SELECT date_key FROM calendar_days)
    UNION ALL SELECT 'fct_order_items', 'relationships', 'product_sk', count(*)
    FROM fct_order_items WHERE product_sk IS NOT NULL
        AND product_sk NOT IN (SELECT product_sk FROM dim_product)
    UNION ALL SELECT 'fct_order_items', 'relationships', 'seller_sk', count(*)
    FROM fct_order_items WHERE seller_sk IS NOT NULL
        AND seller_sk NOT IN (SELECT seller_sk FROM dim_seller)
    UNION ALL SELECT 'fct_order_items', 'relationships', 'order_id', count(*)
    FROM fct_order_items WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM fct_orders)
    UNION ALL SELECT 'fct_payments', 'relationships', 'order_id', count(*)
    FROM fct_payments WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM fct_orders)
    UNION ALL SELECT 'fct_reviews', 'relationships', 'order_id', count(*)
    FROM fct_reviews WHERE order_id IS NOT NULL
        AND order_id NOT IN (SELECT order_id FROM fct_orders)
    UNION ALL SELECT 'fct_order_items', 'relationships', 'purchase_date_key', count(*)
    FROM fct_order_items WHERE purchase_date_key IS NOT NULL
        AND purchase_date_key NOT IN (SELECT date_key FROM calendar_days)
    UNION ALL SELECT 'fct_reviews', 'relationships', 'sent_date_key', count(*)
    FROM fct_reviews WHERE sent_date_key IS NOT NULL
        AND sent_date_key NOT IN (SELECT date_key FROM calendar_days)
    UNION ALL SELECT 'fct_orders', 'non_negative', 'gross_revenue', count(*)
    FROM fct_orders WHERE gross_revenue < 0
    UNION ALL SELECT 'fct_orders', 'non_negative', 'payment_value', count(*)
    FROM fct_orders WHERE payment_value < 0
    UNION ALL SELECT 'fct_order_items', 'non_negative', 'item_revenue', count(*)
    FROM fct_order_items WHERE item_revenue < 0
    UNION ALL SELECT 'mart_seller_monthly', 'non_negative', 'late_orders', count(*)
    FROM mart_seller_monthly WHERE late_orders < 0
    UNION ALL SELECT 'fct_payments', 'between', 'installments', count(*)
    FROM fct_payments WHERE installments < 0 OR installments > 24
    UNION ALL SELECT 'fct_reviews', 'between', 'score', count(*)
    FROM fct_reviews WHERE score < 1 OR score > 5
    UNION ALL SELECT 'mart_customer_cohorts', 'between', 'retention_rate', count(*)
    FROM mart_customer_cohorts WHERE retention_rate < 0 OR retention_rate > 1
) AS results(model, test, column_name, failures)
