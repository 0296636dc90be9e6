SELECT coalesce(strftime(cohort_month, '%Y-%m'), 'all') AS cohort, coalesce(age::VARCHAR, 'all') AS months_since_first,
    sum(active_customers)::BIGINT AS active_customers, sum(cohort_size)::BIGINT AS cohort_size,
    sum(active_customers) / sum(cohort_size) AS retention
FROM (SELECT *, months_since_first AS age FROM mart_customer_cohorts WHERE months_since_first >= 1)
GROUP BY CUBE (cohort_month, age)
HAVING count(*) > 0
