SELECT order_id, final_status AS order_status, purchased_at, approved_at, delivered_carrier_at, delivered_customer_at,
    min(tick) AS first_tick, max(tick) AS last_tick, count(DISTINCT tick) AS writes
FROM csv_conform_orders
JOIN (
    SELECT order_id, date_trunc('day', min(event_at) OVER ()) AS origin,
        greatest(1, ceil(date_diff('second', origin, event_at) / 2592000))::INT AS tick
    FROM order_events
) USING (order_id)
GROUP BY ALL
