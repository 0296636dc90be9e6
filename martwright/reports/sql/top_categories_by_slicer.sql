SELECT year, state, row_number() OVER (PARTITION BY year, state ORDER BY item_revenue DESC, category) AS position,
    category, item_revenue
FROM (
    SELECT year, state, category, coalesce(sum(item_revenue), 0) AS item_revenue
    FROM stg_order_items JOIN sliced_orders USING (order_id) JOIN stg_products USING (product_id)
    WHERE valid GROUP BY ALL
)
QUALIFY position <= 10
