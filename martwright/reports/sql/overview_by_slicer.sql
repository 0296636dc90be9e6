SELECT * FROM (
    SELECT year, state, coalesce(sum(gross_revenue) FILTER (valid), 0) AS revenue, count(*) FILTER (valid) AS orders,
        avg(gross_revenue::DOUBLE) FILTER (valid) AS average_order_value,
        count(DISTINCT customer_unique_id) FILTER (valid) AS customers,
        avg((NOT is_late)::INT) FILTER (is_delivered) AS on_time_rate
    FROM sliced_orders GROUP BY ALL
)
LEFT JOIN (
    SELECT year, state, avg(score) AS avg_review_score FROM sliced_orders JOIN stg_reviews USING (order_id) GROUP BY ALL
) USING (year, state)
