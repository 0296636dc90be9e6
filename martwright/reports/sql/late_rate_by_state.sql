SELECT state, count(*) AS delivered_orders,
    round((100 * count(*) FILTER (is_late) / nullif(count(*), 0))::DECIMAL(28, 9), 2) AS late_pct
FROM located_orders WHERE is_delivered AND has_address GROUP BY state HAVING count(*) >= 100
