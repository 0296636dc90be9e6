SELECT seller_id, seller_state, seller_city, coalesce(sum(revenue), 0) AS revenue, sum(orders)::BIGINT AS orders,
    sum(delivered_orders)::BIGINT AS delivered_orders, sum(late_orders)::BIGINT AS late_orders,
    sum(late_orders) / nullif(sum(delivered_orders), 0) AS late_rate, avg(avg_review_score)::DOUBLE AS avg_review_score,
    rank() OVER (ORDER BY coalesce(sum(revenue), 0) DESC) AS revenue_rank,
    rank() OVER (PARTITION BY seller_state ORDER BY coalesce(sum(revenue), 0) DESC) AS state_rank,
    10 * sum(late_orders) > sum(delivered_orders) AS late_flag,
    coalesce(sum(avg_review_score - 3.5) < 0, false) AS score_flag
FROM mart_seller_monthly
GROUP BY seller_id, seller_state, seller_city
