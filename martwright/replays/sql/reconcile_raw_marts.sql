SELECT check_name, coalesce(expected, 0) AS source_value, coalesce(found, 0) AS target_value,
    source_value = target_value AS ok
FROM (VALUES
    ('orders', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM fct_orders)),
    ('order_items', (SELECT count(*) FROM stg_order_items), (SELECT count(*) FROM fct_order_items)),
    ('reviews', (SELECT count(*) FROM stg_reviews), (SELECT count(*) FROM fct_reviews)),
    ('item_revenue', (SELECT sum(item_revenue) FROM stg_order_items), (SELECT sum(item_revenue) FROM fct_order_items)),
    ('order_revenue', (SELECT sum(item_revenue) FROM fct_order_items), (SELECT sum(gross_revenue) FROM fct_orders)),
    ('payments', (SELECT sum(payment_value) FROM stg_payments), (SELECT sum(payment_value) FROM fct_payments))
) AS checks(check_name, expected, found)
