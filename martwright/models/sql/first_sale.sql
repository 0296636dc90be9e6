WITH sales AS (SELECT product_id, seller_id, purchased_at FROM stg_order_items JOIN stg_orders USING (order_id))
SELECT 'product' AS entity, product_id AS entity_id, min(purchased_at) AS appears_at
FROM sales SEMI JOIN src_products USING (product_id) GROUP BY product_id
UNION ALL
SELECT 'seller', seller_id, min(purchased_at) FROM sales SEMI JOIN src_sellers USING (seller_id) GROUP BY seller_id
