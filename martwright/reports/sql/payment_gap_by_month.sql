SELECT period, coalesce(sum(gross_revenue), 0) AS revenue, coalesce(sum(payment_value), 0) AS paid,
    count(*) FILTER (payment_value > gross_revenue) AS overpaid_orders,
    sum(greatest(payment_value - gross_revenue, 0)) AS overpaid,
    count(*) FILTER (payment_value < gross_revenue) AS underpaid_orders,
    sum(greatest(gross_revenue - payment_value, 0)) AS underpaid
FROM (
    SELECT *, unnest([month_label, 'all']) AS period FROM order_figures WHERE valid
    UNION ALL BY NAME SELECT 'all' AS period
)
WHERE period IS NOT NULL
GROUP BY period
