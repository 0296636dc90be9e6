SELECT order_id, customer_id, customer_unique_id, order_status AS final_status,
    TRY_CAST(regexp_extract(order_purchase_timestamp, time_pattern) AS TIMESTAMP) AS purchased_at,
    TRY_CAST(regexp_extract(order_approved_at, time_pattern) AS TIMESTAMP) AS approved_at,
    TRY_CAST(regexp_extract(order_delivered_carrier_date, time_pattern) AS TIMESTAMP) AS delivered_carrier_at,
    TRY_CAST(regexp_extract(order_delivered_customer_date, time_pattern) AS TIMESTAMP) AS delivered_customer_at,
    TRY_CAST(regexp_extract(order_estimated_delivery_date, time_pattern) AS TIMESTAMP)::DATE AS estimated_delivery_date,
    repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix AS zip_code_prefix,
    customer_city AS city, customer_state AS state
FROM (SELECT DISTINCT *, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$' AS time_pattern FROM export_orders)
LEFT JOIN (SELECT DISTINCT * FROM export_customers) USING (customer_id)
