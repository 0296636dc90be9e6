SELECT c.*, (SELECT count(*) FROM newest_orders WHERE purchased_at::DATE = c.date) AS orders
FROM calendar_days AS c
