SELECT
    CASE WHEN delay_days IS NULL OR delay_days >= 8 THEN '4. 8+ days late' WHEN delay_days >= 1 THEN '3. 1-7 days late'
        WHEN delay_days >= -9 THEN '2. on time' ELSE '1. 10+ days early' END AS delay_bucket,
    round(avg(score)::DECIMAL(28, 9), 2) AS avg_score, count(*) AS reviews
FROM stg_reviews JOIN order_figures USING (order_id)
WHERE score IS NOT NULL AND is_delivered
GROUP BY ALL
