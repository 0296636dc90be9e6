SELECT stage, table_name, watermark_to AS watermark, raw_rows, newest_update, run_no AS logged_runs
FROM load_figures JOIN (VALUES ('before', 1), ('stopped', 1), ('retried', 2)) AS stages(stage, run_no) USING (run_no)
WHERE replay = 'restart'
