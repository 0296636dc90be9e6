WITH bought AS (
    SELECT customer_unique_id, month FROM order_figures
    WHERE valid AND customer_unique_id IS NOT NULL AND month IS NOT NULL
), members AS (
    SELECT customer_unique_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM bought GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since_first,
    count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
    round((active_customers / cohort_size)::DECIMAL(18, 12), 4) AS retention_rate
FROM bought JOIN members USING (customer_unique_id)
GROUP BY cohort_month, months_since_first, cohort_size
