SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, year(d) AS year, quarter(d) AS quarter,
    month(d) AS month, strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS year_month,
    date_trunc('month', d)::DATE AS month_start, isodow(d) AS day_of_week, strftime(d, '%a') AS day_name,
    isodow(d) > 5 AS is_weekend
FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) AS span(d)
