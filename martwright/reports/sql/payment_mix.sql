SELECT payment_type, count(*) AS payments, sum(payment_value) AS value
FROM stg_payments SEMI JOIN src_orders USING (order_id) GROUP BY payment_type
