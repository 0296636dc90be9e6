SELECT *, if(rule IN ('delivered_without_date', 'sent_before_purchase'), 'warn', 'error') AS severity FROM (
    SELECT 'orders', unnest([
        if(order_status NOT IN (
            'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'
        ), 'unknown_status', NULL),
        if(approved_at < purchased_at, 'approved_before_purchase', NULL),
        if(order_status = 'delivered' AND delivered_customer_at IS NULL, 'delivered_without_date', NULL)
    ]), order_id FROM stg_orders
    UNION ALL
    SELECT 'order_items', 'negative_amount', order_id || '|' || order_item_id
    FROM stg_order_items WHERE least(price, freight_value) < 0
    UNION ALL
    SELECT 'order_payments', unnest([
        if(payment_value < 0, 'negative_amount', NULL),
        if(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'), 'unknown_type', NULL),
        if(installments < 0 OR installments > 24, 'installments_out_of_range', NULL)
    ]), order_id || '|' || payment_sequential FROM stg_payments
    UNION ALL
    SELECT 'order_reviews', unnest([
        if(score < 1 OR score > 5, 'score_out_of_range', NULL),
        if((score IS NULL) != (answered_at IS NULL), 'score_answer_mismatch', NULL),
        if(sent_at::DATE < purchased_at::DATE, 'sent_before_purchase', NULL)
    ]), review_id || '|' || order_id FROM stg_reviews LEFT JOIN stg_orders USING (order_id)
) AS violations(table_name, rule, row_key)
WHERE rule IS NOT NULL
