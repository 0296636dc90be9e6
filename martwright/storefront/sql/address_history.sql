WITH marked AS (
    SELECT *, [zip_code_prefix, city, state] IS DISTINCT FROM lag([zip_code_prefix, city, state]) OVER (
        PARTITION BY customer_unique_id ORDER BY purchased_at, order_id
    ) AS moved
    FROM csv_conform_orders WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (moved) OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS version_no
    FROM marked
)
SELECT customer_unique_id, version_no, zip_code_prefix, city, state, min(purchased_at) AS valid_from,
    lead(min(purchased_at)) OVER (PARTITION BY customer_unique_id ORDER BY version_no) AS valid_to, count(*) AS orders
FROM numbered
GROUP BY customer_unique_id, version_no, zip_code_prefix, city, state
