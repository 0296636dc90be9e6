SELECT coalesce(sum(gross_revenue), 0) AS revenue, count(*) AS orders,
    round((avg(gross_revenue) FILTER (item_count > 0))::DECIMAL(28, 9), 2) AS average_order_value,
    round((
        100 * count(DISTINCT customer_unique_id) FILTER (customer_order_number > 1)
            / nullif(count(DISTINCT customer_unique_id), 0)
    )::DECIMAL(28, 9), 2) AS repeat_share_pct,
    (SELECT count(customer_unique_id) FROM order_figures WHERE customer_order_number = 2) AS repeat_customers
FROM order_figures WHERE valid
