-- For each run and each key that it sees: the stamp extracted, if any, and the stamp stored before and after.
SELECT *,
    max(extracted) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_before,
    max(extracted) OVER (runs ROWS UNBOUNDED PRECEDING) AS stored_after
FROM (
    SELECT replay, run_no, table_name, row_key,
        if(max(updated_at) > lower_bound AND max(updated_at) <= watermark_to, max(updated_at), NULL) AS extracted
    FROM feed_versions JOIN load_runs ON committed_at <= started_at
    GROUP BY replay, run_no, table_name, row_key, lower_bound, watermark_to
)
WINDOW runs AS (PARTITION BY replay, table_name, row_key ORDER BY run_no)
