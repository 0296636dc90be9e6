SELECT role, (SELECT count(*) FROM stg_sellers WHERE state = role) AS sellers,
    (SELECT count(*) FROM seller_sales WHERE seller_state = role) AS items_sold,
    (SELECT coalesce(sum(item_revenue), 0) FROM seller_sales WHERE seller_state = role) AS seller_revenue,
    (SELECT coalesce(sum(gross_revenue), 0) FROM order_figures WHERE valid) AS order_revenue
FROM (VALUES ('SP'), ('RJ'), ('MG')) AS roles(role)
