-- Each order once for every setting of the year and state filters that shows it.
SELECT * FROM (
    SELECT * REPLACE (unnest([state, 'all']) AS state)
    FROM (SELECT *, unnest([year_label, 'all']) AS year FROM located_orders)
)
WHERE year IS NOT NULL AND state IS NOT NULL
