SELECT load_no, if(table_name = 'orders', row_key, regexp_replace(row_key, '\|-?\d+$', '')) AS order_id,
    bool_or(table_name = 'orders') AS order_changed, bool_or(table_name = 'order_items') AS items_changed,
    bool_or(table_name = 'order_payments') AS payments_changed
FROM applied_versions
WHERE table_name IN ('orders', 'order_items', 'order_payments')
GROUP BY 1, 2
