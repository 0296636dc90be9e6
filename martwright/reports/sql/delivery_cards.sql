SELECT count(*) AS delivered_orders,
    round((100 * count(*) FILTER (is_late) / nullif(count(*), 0))::DECIMAL(28, 9), 2) AS late_pct,
    median(delivery_days::DOUBLE) AS median_delivery_days
FROM order_figures WHERE is_delivered
