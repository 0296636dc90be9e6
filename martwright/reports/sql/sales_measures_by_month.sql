SELECT period, coalesce(sum(gross_revenue), 0) AS revenue, count(order_id) AS orders,
    revenue::DOUBLE / nullif(count(order_id), 0) AS average_order_value,
    coalesce(sum(item_count), 0)::BIGINT AS items_sold,
    sum(freight_value)::DOUBLE / nullif(revenue, 0) AS freight_share,
    count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT customer_unique_id) FILTER (customer_order_number = 1) AS new_customers
FROM (
    SELECT *, unnest([month_label, 'all']) AS period FROM order_figures WHERE valid
    UNION ALL BY NAME SELECT 'all' AS period
)
WHERE period IS NOT NULL
GROUP BY period
