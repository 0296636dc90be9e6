SELECT * EXCLUDE (created_at, updated_at, committed_at) FROM newest_orders
