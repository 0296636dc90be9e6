SELECT DISTINCT table_name, row_key
FROM row_changes
WHERE changed_at > '2018-08-01' AND changed_at <= '2018-09-01' AND table_name != 'category_translation'
