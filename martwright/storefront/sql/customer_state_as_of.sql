SELECT customer_unique_id, zip_code_prefix, city, state, valid_from AS address_updated_at
FROM address_history WHERE valid_from <= '2018-09-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY customer_unique_id)
