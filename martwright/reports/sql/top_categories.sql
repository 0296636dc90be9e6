SELECT row_number() OVER (ORDER BY revenue DESC, category) AS position, * FROM (
    SELECT category, coalesce(sum(item_revenue), 0) AS revenue
    FROM stg_order_items JOIN order_figures USING (order_id) JOIN stg_products USING (product_id)
    WHERE valid GROUP BY category
)
QUALIFY position <= 10
