-- The loads that complete are those of the restart drill. The second reconciliation still finds the first of them.
WITH reports AS (
    SELECT entry_no, seen_at::TIMESTAMP AS seen_at, run_no, watermark_to AS watermark
    FROM (VALUES (2, '2018-09-01', 1), (3, '2018-10-01', 1), (5, '2019-01-01', 2)) AS planned(entry_no, seen_at, run_no)
    JOIN load_runs USING (run_no)
    WHERE replay = 'restart'
), paired AS (
    SELECT entry_no, table_name, arg_max(created_at, updated_at) <= watermark AS due,
        max(updated_at) <= watermark AND max(updated_at) != max(stored_after) AS is_stale,
        max(stored_after) AS raw_version, arg_max_null(amount, updated_at) AS source_amount,
        max(amount) FILTER (updated_at = stored_after) AS raw_amount
    FROM reports
    JOIN feed_versions ON committed_at <= seen_at
    LEFT JOIN (SELECT run_no, table_name, row_key, stored_after FROM loaded_keys WHERE replay = 'restart')
        USING (run_no, table_name, row_key)
    GROUP BY entry_no, watermark, table_name, row_key
), failures AS (
    SELECT entry_no, (count(*) FILTER (due AND raw_version IS NULL) > 0)::INT + (count(*) FILTER (is_stale) > 0)::INT
        + (coalesce(sum(source_amount) FILTER (due), 0) != coalesce(sum(raw_amount), 0))::INT AS failed
    FROM paired
    GROUP BY entry_no, table_name
)
SELECT 3 * run_no - 2 AS entry_no, 'load' AS kind, watermark_to AS watermark, sum(extracted)::BIGINT AS extracted,
    sum(applied)::BIGINT AS applied, NULL AS failed_checks, NULL AS ok
FROM load_figures
WHERE replay = 'restart'
GROUP BY run_no, watermark_to
UNION ALL
SELECT entry_no, 'reconcile', watermark, NULL, NULL, coalesce(sum(failed), 0)::INT, coalesce(sum(failed), 0) = 0
FROM reports LEFT JOIN failures USING (entry_no)
GROUP BY entry_no, watermark
