WITH dated AS (SELECT * FROM seller_sales WHERE month IS NOT NULL)
SELECT seller_id, strftime(month, '%Y-%m') AS year_month, coalesce(sum(item_revenue), 0) AS revenue,
    count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (delivered_late) AS late_orders
FROM (
    SELECT seller_id, unnest((SELECT list(DISTINCT month) FROM dated)) AS month
    FROM (SELECT DISTINCT seller_id FROM dated)
)
LEFT JOIN dated USING (seller_id, month)
GROUP BY ALL
