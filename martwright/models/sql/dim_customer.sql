SELECT md5(customer_unique_id || '|' || effective_at::VARCHAR) AS customer_sk, customer_unique_id, zip_code_prefix,
    tidy_city AS city, upper(state) AS state, effective_at AS address_effective_at,
    if(address_no = 1, TIMESTAMP '1900-01-01', effective_at) AS valid_from, valid_to, valid_to IS NULL AS is_current,
    max(address_no) OVER (PARTITION BY customer_unique_id) AS version_count
FROM addresses LEFT JOIN title_cased_cities USING (city)
