-- Each record as `texts`, its unquoted fields, and `typed`, the same with unreadable ones as null.
-- A layout has a letter per field: s for text, i for int, m for money and t for time.
WITH layouts(dataset, key_fields, layout, header) AS (VALUES
    ('order_items', 2, 'sisstmm',
        'order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value'),
    ('order_payments', 2, 'sisim', 'order_id,payment_sequential,payment_type,payment_installments,payment_value'),
    ('order_reviews', 2, 'ssisstt', 'review_id,order_id,review_score,review_comment_title,review_comment_message,'
        || 'review_creation_date,review_answer_timestamp'),
    ('products', 1, 'ssiiiiiii', 'product_id,product_category_name,product_name_lenght,product_description_lenght,'
        || 'product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm'),
    ('sellers', 1, 'ssss', 'seller_id,seller_zip_code_prefix,seller_city,seller_state')
)
SELECT dataset, record_id,
    [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS texts,
    [
        CASE layout[place]
            WHEN 's' THEN field
            WHEN 'i' THEN TRY_CAST(regexp_extract(field, '^-?\d{1,9}$') AS INT)::VARCHAR
            WHEN 'm' THEN nullif(regexp_extract(field, '^-?\d{1,10}(\.\d\d?)?$'), '')
            ELSE TRY_CAST(
                regexp_extract(field, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP
            )::VARCHAR
        END
        FOR field, place IN texts
    ] AS typed,
    typed[:key_fields] AS record_key,
    regexp_full_match(record || ',', '(("([^"]|"")*"|[^,"\r\n]*),)*') AND len(texts) = length(layout)
        AND list_count(record_key) = key_fields AS accepted
FROM export_records JOIN layouts USING (dataset)
WHERE record != header
