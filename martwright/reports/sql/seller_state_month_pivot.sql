SELECT seller_state, year(month) AS year,
    sum(item_revenue) FILTER (month(month) = 1) AS m01,
    sum(item_revenue) FILTER (month(month) = 2) AS m02,
    sum(item_revenue) FILTER (month(month) = 3) AS m03,
    sum(item_revenue) FILTER (month(month) = 4) AS m04,
    sum(item_revenue) FILTER (month(month) = 5) AS m05,
    sum(item_revenue) FILTER (month(month) = 6) AS m06,
    sum(item_revenue) FILTER (month(month) = 7) AS m07,
    sum(item_revenue) FILTER (month(month) = 8) AS m08,
    sum(item_revenue) FILTER (month(month) = 9) AS m09,
    sum(item_revenue) FILTER (month(month) = 10) AS m10,
    sum(item_revenue) FILTER (month(month) = 11) AS m11,
    sum(item_revenue) FILTER (month(month) = 12) AS m12,
    coalesce(sum(item_revenue), 0) AS total
FROM seller_sales WHERE month IS NOT NULL GROUP BY ALL
