SELECT review_id, order_id, score,
    nullif(trim(comment_title, ' '), '') AS comment_title,
    nullif(trim(comment_message, ' '), '') AS comment_message,
    sent_at, answered_at
FROM newest_order_reviews
