SELECT review_id, order_id, strftime(sent_at, '%Y%m%d')::INT AS sent_date_key, score,
    answered_at IS NOT NULL AS is_answered, coalesce(replace(comment_message, ' ', '') != '', false) AS has_comment,
    sent_at, answered_at,
    (sign(micros) * ((abs(micros) + 180000000) // 360000000) * 0.1)::DECIMAL(12, 1) AS response_hours,
    1 + (committed_at >= '2017-09-01')::INT + (committed_at >= '2018-09-01')::INT AS load_no
FROM (SELECT *, date_diff('microsecond', sent_at, answered_at) AS micros FROM newest_order_reviews)
