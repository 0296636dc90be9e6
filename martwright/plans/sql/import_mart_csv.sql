SELECT nullif(customer_unique_id, '') AS customer_unique_id, nullif(zip_code_prefix, '') AS zip_code_prefix,
    nullif(city, '') AS city, nullif(state, '') AS state, address_effective_at, valid_to, is_current, version_count
FROM dim_customer
