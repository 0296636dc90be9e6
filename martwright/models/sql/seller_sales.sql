-- The items of valid orders whose seller is known.
SELECT seller_id, upper(s.state) AS seller_state, order_id, item_revenue, month, year_label,
    is_delivered, is_delivered AND is_late AS delivered_late
FROM stg_order_items JOIN order_figures USING (order_id) JOIN newest_sellers AS s USING (seller_id)
WHERE valid
