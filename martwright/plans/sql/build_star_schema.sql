SELECT 'dim_date' AS mart, count(*) AS row_count, NULL AS amount FROM calendar_days
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller
UNION ALL SELECT 'fct_orders', count(*), coalesce(sum(gross_revenue), 0) FROM fct_orders
UNION ALL SELECT 'fct_order_items', count(*), coalesce(sum(item_revenue), 0) FROM fct_order_items
UNION ALL SELECT 'fct_payments', count(*), coalesce(sum(payment_value), 0) FROM fct_payments
UNION ALL SELECT 'fct_reviews', count(*), NULL FROM fct_reviews
UNION ALL SELECT 'mart_seller_monthly', count(*), coalesce(sum(revenue), 0) FROM mart_seller_monthly
UNION ALL SELECT 'mart_customer_cohorts', count(*), NULL FROM mart_customer_cohorts
