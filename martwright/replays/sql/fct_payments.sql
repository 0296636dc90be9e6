SELECT order_id, payment_sequential, strftime(purchased_at, '%Y%m%d')::INT AS purchase_date_key, payment_type,
    installments, payment_value,
    1 + (p.committed_at >= '2017-09-01')::INT + (p.committed_at >= '2018-09-01')::INT AS load_no
FROM newest_order_payments AS p JOIN newest_orders USING (order_id)
