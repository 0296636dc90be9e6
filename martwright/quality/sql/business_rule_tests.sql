SELECT *, if(failures = 0, 'pass', severity) AS status FROM (
    SELECT 'cohort_starts_full', 'error', count(*)
    FROM mart_customer_cohorts WHERE months_since_first = 0 AND active_customers != cohort_size
    UNION ALL SELECT 'delivered_has_date', 'warn', count(*)
    FROM fct_orders WHERE order_status = 'delivered' AND delivered_customer_at IS NULL
    UNION ALL SELECT 'item_status_matches', 'error', count(*)
    FROM fct_order_items AS i JOIN fct_orders AS o USING (order_id) WHERE i.order_status != o.order_status
    UNION ALL SELECT 'one_current_version', 'error', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_unique_id HAVING count_if(is_current) != 1)
    UNION ALL SELECT 'lifecycle_ordered', 'error', count(*) FROM fct_orders WHERE approved_at < purchased_at
    UNION ALL SELECT 'revenue_equals_items', 'error', count(*) FROM fct_orders AS o
    WHERE gross_revenue != (SELECT coalesce(sum(item_revenue), 0) FROM fct_order_items WHERE order_id = o.order_id)
    UNION ALL SELECT 'review_after_purchase', 'warn', count(*)
    FROM fct_reviews JOIN fct_orders USING (order_id) WHERE sent_date_key < purchase_date_key
    UNION ALL SELECT 'versions_tile', 'error', count(*) FROM (
        SELECT 1 FROM dim_customer
        WINDOW moves AS (PARTITION BY customer_unique_id ORDER BY address_effective_at)
        QUALIFY valid_to IS DISTINCT FROM lead(address_effective_at) OVER moves
    )
    UNION ALL SELECT 'answered_has_score', 'error', count(*) FROM fct_reviews WHERE is_answered = (score IS NULL)
) AS results(test, severity, failures)
