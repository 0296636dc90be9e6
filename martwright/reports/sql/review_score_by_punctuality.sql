WITH scored AS (SELECT * FROM stg_reviews JOIN order_figures USING (order_id) WHERE score IS NOT NULL)
SELECT period, count(score) AS reviews, avg(score) AS avg_score, avg(score) FILTER (is_late) AS avg_score_late,
    avg(score) FILTER (is_delivered AND NOT is_late) AS avg_score_on_time
FROM (
    SELECT *, unnest([month_label, 'all']) AS period FROM scored
    UNION ALL BY NAME SELECT 'all' AS period
)
WHERE period IS NOT NULL
GROUP BY period
