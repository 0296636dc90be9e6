SELECT order_id, customer_sk, order_status, item_count, gross_revenue, payment_value, customer_order_number,
    cohort_month, 1 + (arrived_at >= '2017-09-01')::INT + (arrived_at >= '2018-09-01')::INT AS load_no
FROM fct_orders
JOIN (
    SELECT order_id, max(committed_at) AS arrived_at
    FROM (
        SELECT order_id, committed_at FROM newest_orders
        UNION ALL SELECT order_id, committed_at FROM newest_order_items
        UNION ALL SELECT order_id, committed_at FROM newest_order_payments
    )
    GROUP BY order_id
) USING (order_id)
