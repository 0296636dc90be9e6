WITH paired AS (
    SELECT table_name, row_key, arg_max(created_at, updated_at) <= '2018-09-01' AS due,
        max(updated_at) AS source_version, arg_max_null(amount, updated_at) AS source_amount,
        max(updated_at) FILTER (landed) AS raw_version, arg_max_null(amount, updated_at) FILTER (landed) AS raw_amount
    FROM (SELECT *, greatest(updated_at, committed_at) <= '2018-09-01' AS landed FROM feed_versions)
    GROUP BY table_name, row_key
), judged AS (
    SELECT *, due AND raw_version IS NULL AS is_missing,
        source_version <= '2018-09-01' AND raw_version != source_version AS is_stale
    FROM table_names LEFT JOIN paired USING (table_name)
), checks(table_name, check_name, source_value, target_value, offenders) AS (
    SELECT table_name, 'missing', count(*) FILTER (due), count(raw_version) FILTER (due),
        list(row_key ORDER BY row_key) FILTER (is_missing)
    FROM judged GROUP BY table_name
    UNION ALL
    SELECT table_name, 'stale', 0, count(*) FILTER (is_stale), list(row_key ORDER BY row_key) FILTER (is_stale)
    FROM judged GROUP BY table_name
    UNION ALL
    SELECT table_name, 'phantom', 0, count(raw_version) FILTER (source_version IS NULL), NULL
    FROM judged GROUP BY table_name
    UNION ALL
    SELECT table_name, 'amount', coalesce(sum(source_amount) FILTER (due), 0), coalesce(sum(raw_amount), 0), NULL
    FROM judged WHERE table_name IN ('order_items', 'order_payments') GROUP BY table_name
)
SELECT * EXCLUDE (offenders), source_value = target_value AS ok, coalesce(offenders[:3], []) AS examples FROM checks
