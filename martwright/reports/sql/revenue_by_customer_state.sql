SELECT state, sum(gross_revenue) AS revenue, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM located_orders WHERE valid AND has_address GROUP BY state
