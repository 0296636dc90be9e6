SELECT month, coalesce(sent, 0) AS reviews_sent, coalesce(bought, 0) AS reviews_of_purchases, response_rate
FROM (SELECT date_trunc('month', sent_at)::DATE AS month, count(*) AS sent FROM stg_reviews GROUP BY ALL)
FULL JOIN (
    SELECT month, count(*) AS bought, count(answered_at) / count(*) AS response_rate
    FROM stg_reviews JOIN order_figures USING (order_id) GROUP BY month
) USING (month)
WHERE year(month) BETWEEN 2016 AND 2019
