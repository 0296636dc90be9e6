SELECT seller_state, count(DISTINCT (seller_id, order_id)) FILTER (is_delivered) AS delivered_orders,
    count(DISTINCT (seller_id, order_id)) FILTER (delivered_late) AS late_orders,
    late_orders / nullif(delivered_orders, 0) AS late_rate
FROM seller_sales GROUP BY seller_state
