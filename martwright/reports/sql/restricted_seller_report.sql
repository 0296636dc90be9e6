WITH viewers AS (
    SELECT 'role' AS viewer_kind, state AS viewer, state AS seller_state
    FROM (VALUES ('SP'), ('RJ'), ('MG')) AS roles(state)
    UNION
    SELECT 'user', lower(email), upper(state) FROM user_region WHERE email IS NOT NULL
), months AS (
    SELECT *, 'all' AS year FROM mart_seller_monthly
    UNION ALL
    SELECT *, year(month)::VARCHAR FROM mart_seller_monthly WHERE year(month) BETWEEN 2016 AND 2019
)
SELECT viewer_kind, viewer, year, seller_id, seller_state, count(*) AS months, coalesce(sum(revenue), 0) AS revenue,
    sum(orders)::BIGINT AS orders, sum(late_orders) / nullif(sum(delivered_orders), 0) AS late_rate,
    avg(avg_review_score)::DOUBLE AS avg_review_score,
    rank() OVER (PARTITION BY viewer_kind, viewer, year ORDER BY coalesce(sum(revenue), 0) DESC) AS revenue_rank,
    rank() OVER (
        PARTITION BY viewer_kind, viewer, year, seller_state ORDER BY coalesce(sum(revenue), 0) DESC
    ) AS state_rank,
    10 * sum(late_orders) > sum(delivered_orders) AS late_flag,
    coalesce(sum(avg_review_score - 3.5) < 0, false) AS score_flag
FROM months JOIN viewers USING (seller_state)
GROUP BY viewer_kind, viewer, year, seller_id, seller_state
