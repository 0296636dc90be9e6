SELECT order_id, customer_id, customer_unique_id,
    CASE WHEN last_event_at <= event_at THEN final_status WHEN reach_shipped <= event_at THEN 'shipped'
        WHEN reach_approved <= event_at THEN 'approved' ELSE 'created' END AS order_status,
    purchased_at, if(reach_approved <= event_at, approved_at, NULL) AS approved_at,
    if(reach_shipped <= event_at, delivered_carrier_at, NULL) AS delivered_carrier_at,
    if(reach_delivered <= event_at, delivered_customer_at, NULL) AS delivered_customer_at,
    estimated_delivery_date, event_at AS updated_at
FROM csv_conform_orders JOIN order_lifecycle_reach USING (order_id) JOIN order_events USING (order_id)
