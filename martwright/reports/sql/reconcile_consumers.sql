SELECT consumer, headline_revenue,
    coalesce(shown, 0) AS consumer_revenue, consumer_revenue - headline_revenue AS difference,
    if(difference = 0, 'OK', 'MISMATCH') AS verdict
FROM (
    SELECT 'item_fact', sum(item_revenue) FROM fct_order_items WHERE order_status NOT IN ('canceled', 'unavailable')
    UNION ALL SELECT 'seller_workbook', sum(revenue) FROM mart_seller_monthly
) AS consumers(consumer, shown)
JOIN (SELECT coalesce(sum(gross_revenue), 0) AS headline_revenue FROM order_figures WHERE valid) ON true
