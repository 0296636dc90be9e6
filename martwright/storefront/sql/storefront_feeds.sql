SELECT table_name, count(DISTINCT row_key) AS inserts, count(row_key) - inserts AS updates,
    min(changed_at) AS first_change_at, max(changed_at) AS last_change_at
FROM table_names LEFT JOIN row_changes USING (table_name)
GROUP BY table_name
