SELECT month, revenue,
    if(month <= last_order_at, sum(revenue) OVER (PARTITION BY year(month) ORDER BY month), NULL) AS revenue_ytd,
    if(month <= last_order_at, sum(revenue) OVER (ORDER BY month), NULL) AS running_total,
    if(month <= last_order_at, avg(revenue::DOUBLE) OVER (ORDER BY month ROWS 2 PRECEDING), NULL) AS moving_avg_3m
FROM calendar_revenue
