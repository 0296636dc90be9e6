SELECT review_id, order_id, visible_at, if(shown, score, NULL) AS score,
    if(shown, comment_title, NULL) AS comment_title, if(shown, comment_message, NULL) AS comment_message, sent_at,
    if(shown, answered_at, NULL) AS answered_at
FROM (SELECT *, shown_at <= '2018-09-01' AS shown FROM review_moments WHERE visible_at <= '2018-09-01')
