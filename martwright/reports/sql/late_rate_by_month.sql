SELECT month, count(*) AS delivered_orders,
    round((100 * count(*) FILTER (is_late) / nullif(count(*), 0))::DECIMAL(28, 9), 2) AS late_pct,
    round(avg(delivery_days)::DECIMAL(28, 9), 1) AS avg_delivery_days
FROM order_figures WHERE is_delivered AND month_label IS NOT NULL GROUP BY month
