SELECT DISTINCT order_id, updated_at, order_status, committed_at,
    committed_at > updated_at + INTERVAL 10 MINUTE AS beyond_lookback
FROM src_orders
