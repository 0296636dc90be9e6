-- For each batch, the keys that it advances.
SELECT table_name, row_key, 1 + (committed_at >= '2017-09-01')::INT + (committed_at >= '2018-09-01')::INT AS load_no
FROM feed_versions
GROUP BY table_name, row_key, load_no
QUALIFY coalesce(max(updated_at) > max(max(updated_at)) OVER (
    PARTITION BY table_name, row_key ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
