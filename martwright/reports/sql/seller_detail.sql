SELECT seller_id, month, m.orders, m.revenue, m.late_orders, m.avg_review_score, s.revenue AS total_revenue,
    revenue_rank, late_rate
FROM mart_seller_monthly AS m
JOIN (SELECT * FROM seller_scorecard ORDER BY late_orders DESC, seller_id LIMIT 1) AS s USING (seller_id)
