SELECT seller_id, seller_state, city AS seller_city, month, count(*) AS orders, sum(lines)::BIGINT AS items,
    sum(charged) AS revenue, count_if(is_delivered)::BIGINT AS delivered_orders,
    count_if(delivered_late)::BIGINT AS late_orders, round(avg(mean_score)::DECIMAL(18, 10), 2) AS avg_review_score
FROM (SELECT * EXCLUDE (item_revenue), count(*) AS lines, sum(item_revenue) AS charged FROM seller_sales GROUP BY ALL)
JOIN stg_sellers USING (seller_id)
LEFT JOIN (SELECT order_id, avg(score) AS mean_score FROM stg_reviews GROUP BY ALL) USING (order_id)
GROUP BY ALL
