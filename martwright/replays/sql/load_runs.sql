-- The runs of each replay, with the window that they extract.
SELECT *, started_at - INTERVAL 2 SECOND AS watermark_to,
    lag(started_at - INTERVAL 2 SECOND) OVER (PARTITION BY replay ORDER BY run_no) AS watermark_from,
    coalesce(watermark_from - lookback, TIMESTAMP '1970-01-01') AS lower_bound
FROM (
    SELECT replay, lookback, unnest(starts)::TIMESTAMP AS started_at, generate_subscripts(starts, 1) AS run_no
    FROM (VALUES
        ('usual', INTERVAL 10 MINUTE, ['2017-09-01', '2018-09-01', '2019-01-01']),
        ('no lookback', INTERVAL 0 MINUTE, ['2017-09-01', '2018-09-01', '2019-01-01']),
        ('restart', INTERVAL 10 MINUTE, ['2018-09-01', '2019-01-01']),
        ('reload', INTERVAL 3650 DAY, ['2019-01-01', '2019-01-01 00:10:00'])
    ) AS replays(replay, lookback, starts)
)
