SELECT month, revenue, (SELECT max(purchased_at) FROM newest_orders) AS last_order_at
FROM (SELECT DISTINCT month_start AS month FROM calendar_days) LEFT JOIN revenue_by_month USING (month)
