SELECT order_id, purchased_at AS reach_created,
    if(approved_at IS NULL, NULL, greatest(reach_created, approved_at)) AS reach_approved,
    if(delivered_carrier_at IS NULL, NULL, greatest(reach_created, reach_approved, delivered_carrier_at))
        AS reach_shipped,
    if(delivered_customer_at IS NULL, NULL,
        greatest(reach_created, reach_approved, reach_shipped, delivered_customer_at)) AS reach_delivered,
    coalesce(reach_delivered, reach_shipped, reach_approved, reach_created) AS last_event_at,
    coalesce(reach_approved > approved_at OR reach_shipped > delivered_carrier_at
        OR reach_delivered > delivered_customer_at, false) AS out_of_order
FROM csv_conform_orders
