SELECT email, month, count(DISTINCT seller_id) AS sellers, count(*) AS items_sold,
    coalesce(sum(item_revenue), 0) AS revenue
FROM seller_sales
JOIN (SELECT DISTINCT lower(email) AS email, upper(state) AS seller_state FROM user_region) USING (seller_state)
WHERE email IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
