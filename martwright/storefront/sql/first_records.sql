SELECT * FROM export_fields WHERE accepted
QUALIFY record_id = min(record_id) OVER (PARTITION BY dataset, record_key)
