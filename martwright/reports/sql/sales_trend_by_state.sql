WITH monthly AS (
    SELECT state, month, sum(gross_revenue) AS revenue FROM located_orders
    WHERE valid AND state IS NOT NULL AND month BETWEEN '2017-01-01' AND '2018-08-01' GROUP BY ALL
)
SELECT m.*, p.revenue AS revenue_py, (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS yoy,
    sum(m.revenue) OVER (PARTITION BY m.state, year(m.month) ORDER BY m.month) AS revenue_ytd
FROM monthly AS m LEFT JOIN monthly AS p ON p.state = m.state AND p.month + INTERVAL 1 YEAR = m.month
