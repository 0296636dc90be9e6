SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS revenue_pm,
    if(month >= '2017-02-01', (coalesce(revenue, 0) - revenue_pm)::DOUBLE / nullif(revenue_pm, 0), NULL) AS mom,
    if(month >= '2018-01-01' AND month <= last_order_at, lag(revenue, 12) OVER (ORDER BY month), NULL) AS revenue_py,
    (coalesce(revenue, 0) - revenue_py)::DOUBLE / nullif(revenue_py, 0) AS yoy, last_order_at
FROM calendar_revenue
