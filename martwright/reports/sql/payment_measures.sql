WITH paid AS (SELECT p.*, month_label FROM stg_payments AS p JOIN order_figures USING (order_id))
SELECT period, coalesce(sum(payment_value), 0) AS payment_value,
    coalesce(sum(payment_value) FILTER (payment_type = 'voucher'), 0)::DOUBLE / nullif(sum(payment_value), 0)
        AS voucher_share,
    avg(installments) FILTER (payment_type = 'credit_card') AS avg_card_installments
FROM (
    SELECT *, unnest([month_label, 'all']) AS period FROM paid
    UNION ALL BY NAME SELECT 'all' AS period
)
WHERE period IS NOT NULL
GROUP BY period
