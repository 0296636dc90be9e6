SELECT axis, label, count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_delivered AND is_late) AS late_orders,
    1 - late_orders / nullif(delivered_orders, 0) AS on_time_rate,
    avg(delivery_days::DOUBLE) FILTER (is_delivered) AS avg_delivery_days,
    avg(delay_days) FILTER (is_late) AS avg_days_late
FROM (
    SELECT *, unnest(['month', 'state', 'all']) AS axis, unnest([month_label, state, 'all']) AS label
    FROM located_orders
    UNION ALL BY NAME SELECT 'all' AS axis, 'all' AS label
)
WHERE label IS NOT NULL
GROUP BY axis, label
