SELECT order_id, order_item_id, md5(coalesce(product_id, '~')) AS product_sk,
    md5(coalesce(seller_id, '~')) AS seller_sk, strftime(purchased_at, '%Y%m%d')::INT AS purchase_date_key,
    order_status, shipping_limit_at, price, freight_value, price + freight_value AS item_revenue,
    1 + (greatest(i.committed_at, o.committed_at) >= '2017-09-01')::INT
        + (greatest(i.committed_at, o.committed_at) >= '2018-09-01')::INT AS load_no
FROM newest_order_items AS i JOIN newest_orders AS o USING (order_id)
