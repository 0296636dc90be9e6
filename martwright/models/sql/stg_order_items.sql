SELECT * EXCLUDE (created_at, updated_at, committed_at), price + freight_value AS item_revenue FROM newest_order_items
