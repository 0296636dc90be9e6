SELECT o.* EXCLUDE (created_at, updated_at, committed_at), created_at AS src_created_at, updated_at AS src_updated_at,
    load_no, times_applied
FROM newest_orders AS o
JOIN (
    SELECT row_key AS order_id, max(load_no) AS load_no, count(*) AS times_applied
    FROM applied_versions WHERE table_name = 'orders' GROUP BY row_key
) USING (order_id)
