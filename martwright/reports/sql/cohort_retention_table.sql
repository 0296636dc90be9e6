PIVOT (
    SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_size AS customers, 'm' || months_since_first AS age,
        round((100 * active_customers / cohort_size)::DECIMAL(28, 9), 2) AS share
    FROM mart_customer_cohorts
)
ON age IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12') USING max(share)
