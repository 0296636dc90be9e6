SELECT month, sum(gross_revenue) AS revenue, count(*) AS orders
FROM order_figures WHERE valid AND month_label IS NOT NULL GROUP BY month
