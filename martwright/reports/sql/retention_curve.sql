SELECT months_since_first AS month_n, sum(active_customers)::BIGINT AS active_customers,
    sum(cohort_size)::BIGINT AS cohort_customers,
    round((100 * sum(active_customers) / sum(cohort_size))::DECIMAL(28, 9), 3) AS retention_pct
FROM mart_customer_cohorts WHERE months_since_first BETWEEN 1 AND 12 GROUP BY months_since_first
