WITH seen AS (
    SELECT * FROM src_customers
    JOIN (VALUES (1, TIMESTAMP '2017-09-01'), (2, TIMESTAMP '2018-09-01'), (3, TIMESTAMP 'infinity'))
        AS snapshots(snapshot_no, taken_at) ON committed_at < taken_at
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id, snapshot_no ORDER BY updated_at DESC) = 1
), added AS (
    SELECT * FROM seen AS s
    WHERE address_updated_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM seen AS e
        WHERE e.customer_unique_id = s.customer_unique_id AND e.snapshot_no < s.snapshot_no
            AND e.address_updated_at >= s.address_updated_at
    )
)
SELECT customer_unique_id, address_updated_at AS valid_from,
    lead(address_updated_at) OVER (PARTITION BY customer_unique_id ORDER BY snapshot_no) AS valid_to,
    zip_code_prefix, tidy_city AS city, upper(state) AS state, snapshot_no
FROM added LEFT JOIN title_cased_cities USING (city)
