-- Each order with its totals, delivery measures, calendar labels and place among the person's orders.
SELECT o.*,
    coalesce(order_status NOT IN ('canceled', 'unavailable'), false) AS valid,
    date_trunc('month', purchased_at)::DATE AS month,
    if(year(purchased_at) BETWEEN 2016 AND 2019, strftime(purchased_at, '%Y-%m'), NULL) AS month_label,
    month_label[:4] AS year_label,
    strftime(purchased_at, '%Y%m%d')::INT AS purchase_date_key,
    coalesce(lines, 0) AS item_count, coalesce(sellers, 0) AS seller_count, coalesce(prices, 0) AS items_value,
    coalesce(freight, 0) AS freight_value, coalesce(charged, 0) AS gross_revenue, coalesce(paid, 0) AS payment_value,
    order_status = 'delivered' AND delivered_customer_at IS NOT NULL AS is_delivered,
    date_diff('microsecond', purchased_at, delivered_customer_at) AS micros,
    (sign(micros) * ((abs(micros) + 432000000) // 864000000) * 0.01)::DECIMAL(12, 2) AS delivery_days,
    date_diff('day', estimated_delivery_date, delivered_customer_at::DATE) AS delay_days,
    coalesce(delay_days > 0, false) AS is_late,
    row_number() OVER purchases AS customer_order_number,
    date_trunc('month', first_value(purchased_at) OVER purchases)::DATE AS cohort_month
FROM stg_orders AS o
LEFT JOIN (
    SELECT order_id, count(*) AS lines, count(DISTINCT seller_id) AS sellers, sum(price) AS prices,
        sum(freight_value) AS freight, sum(item_revenue) AS charged
    FROM stg_order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM stg_payments GROUP BY ALL) USING (order_id)
WINDOW purchases AS (PARTITION BY customer_unique_id ORDER BY purchased_at NULLS LAST, order_id)
