SELECT period, seller_id, seller_state, coalesce(sum(item_revenue), 0) AS revenue,
    rank() OVER (PARTITION BY period ORDER BY revenue DESC) AS revenue_rank,
    count(DISTINCT order_id) FILTER (delivered_late) / nullif(count(DISTINCT order_id) FILTER (is_delivered), 0)
        AS late_rate
FROM (SELECT *, unnest([year_label, 'all']) AS period FROM seller_sales)
WHERE period IS NOT NULL
GROUP BY period, seller_id, seller_state
