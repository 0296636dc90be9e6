SELECT d.dataset, count(a.record_id) AS records, count(*) FILTER (NOT a.accepted) AS rejected,
    count(*) FILTER (a.accepted) - count(f.record_id) AS repeats, count(f.record_id) AS loaded,
    coalesce(sum(list_count(f.texts) - list_count(f.typed)), 0)::BIGINT AS unreadable,
    if(amount_field IS NULL, NULL, coalesce(sum(f.typed[amount_field]::DECIMAL(12, 2)), 0)) AS amount
FROM (VALUES ('order_items', 6), ('order_payments', 5), ('order_reviews', NULL), ('products', NULL), ('sellers', NULL))
    AS d(dataset, amount_field)
LEFT JOIN export_fields AS a ON a.dataset = d.dataset
LEFT JOIN first_records AS f ON f.record_id = a.record_id
GROUP BY d.dataset, amount_field
