SELECT customer_unique_id, effective_at AS valid_from, valid_to, zip_code_prefix, city, state FROM addresses
