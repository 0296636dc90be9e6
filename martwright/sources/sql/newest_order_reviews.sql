-- Each key's newest version.
SELECT * FROM src_order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at DESC) = 1
