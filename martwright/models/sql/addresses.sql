-- The customer versions whose address date is later than in all earlier versions.
SELECT customer_unique_id, zip_code_prefix, city, state, address_updated_at AS effective_at,
    lead(address_updated_at) OVER moves AS valid_to, row_number() OVER moves AS address_no
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM src_customers WHERE address_updated_at IS NOT NULL)
    QUALIFY coalesce(address_updated_at > max(address_updated_at) OVER (
        PARTITION BY customer_unique_id ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
WINDOW moves AS (PARTITION BY customer_unique_id ORDER BY address_updated_at)
