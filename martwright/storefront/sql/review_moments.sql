SELECT r.*, greatest(sent_at, purchased_at) AS visible_at,
    if(answered_at IS NULL, NULL, greatest(answered_at, visible_at)) AS shown_at
FROM csv_conform_reviews AS r LEFT JOIN csv_conform_orders USING (order_id)
WHERE visible_at IS NOT NULL
