WITH counted AS (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS lifetime FROM order_figures)
SELECT period, count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT customer_unique_id) FILTER (lifetime > 1) AS repeat_customers,
    repeat_customers / nullif(customers, 0) AS repeat_rate
FROM (
    SELECT *, unnest([month_label, 'all']) AS period FROM counted WHERE customer_unique_id IS NOT NULL
    UNION ALL BY NAME SELECT 'all' AS period
)
WHERE period IS NOT NULL
GROUP BY period
