SELECT order_id, customer_sk, o.customer_unique_id, purchase_date_key, order_status, purchased_at, approved_at,
    delivered_carrier_at, delivered_customer_at, estimated_delivery_date, item_count, seller_count, items_value,
    freight_value, gross_revenue, payment_value, is_delivered, delivery_days, delay_days, is_late,
    customer_order_number, customer_order_number = 1 AS is_first_order, cohort_month
FROM order_figures AS o
ASOF LEFT JOIN (SELECT * FROM dim_customer WHERE coalesce(valid_from < valid_to, true)) AS c
    ON c.customer_unique_id = o.customer_unique_id AND c.valid_from <= o.purchased_at
