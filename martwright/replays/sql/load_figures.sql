SELECT replay, run_no, table_name, watermark_from, watermark_to, count(k.extracted) AS extracted,
    count(k.extracted) FILTER (stored_before IS NULL OR stored_before < k.extracted) AS applied,
    count(stored_after) AS raw_rows, max(stored_after) AS newest_update
FROM (SELECT *, unnest((SELECT list(table_name) FROM table_names)) AS table_name FROM load_runs)
LEFT JOIN loaded_keys AS k USING (replay, run_no, table_name)
GROUP BY ALL
