SELECT * EXCLUDE (created_at, committed_at) FROM newest_orders
