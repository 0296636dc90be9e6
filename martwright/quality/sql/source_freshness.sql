SELECT c.table_name, checked_at, committed_at AS last_loaded_at,
    date_diff('microsecond', committed_at, checked_at) // 1000000 AS age_seconds,
    if(committed_at + INTERVAL 24 HOUR >= checked_at, 'pass', 'warn') AS status
FROM (
    SELECT table_name,
        unnest(generate_series(TIMESTAMP '2016-09-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY)) AS checked_at
    FROM table_names WHERE table_name != 'category_translation'
) AS c
ASOF LEFT JOIN feed_versions AS v ON v.table_name = c.table_name AND committed_at <= checked_at
