SELECT typed[1] AS review_id, typed[2] AS order_id, record_id, typed[3]::INT AS score, typed[4] AS comment_title,
    typed[5] AS comment_message, typed[6]::TIMESTAMP AS sent_at,
    if(typed[7] < typed[6], typed[6], typed[7])::TIMESTAMP AS answered_at
FROM first_records WHERE dataset = 'order_reviews'
