SELECT table_name, row_key,
    CASE WHEN bare IS NULL THEN 'missing' WHEN bare = latest THEN 'ok' ELSE 'stale' END AS without_lookback,
    CASE WHEN usual IS NULL THEN 'missing' WHEN usual = latest THEN 'ok' ELSE 'stale' END AS with_lookback
FROM (SELECT table_name, row_key, max(updated_at) AS latest FROM feed_versions GROUP BY ALL)
LEFT JOIN (
    SELECT table_name, row_key, max(stored_after) FILTER (replay = 'no lookback') AS bare,
        max(stored_after) FILTER (replay = 'usual') AS usual
    FROM loaded_keys GROUP BY ALL
) USING (table_name, row_key)
WHERE without_lookback != 'ok' OR with_lookback != 'ok'
