SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS position, seller_id, revenue, orders, avg_review_score
FROM seller_scorecard QUALIFY position <= 10
