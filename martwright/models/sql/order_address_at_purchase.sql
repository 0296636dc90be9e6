SELECT order_id, o.customer_unique_id, purchased_at, effective_at AS address_effective_at, zip_code_prefix,
    upper(state) AS state, if(effective_at IS NULL, NULL, valid_to IS NULL) AS is_current
FROM newest_orders AS o
ASOF LEFT JOIN (SELECT *, if(address_no = 1, TIMESTAMP '0001-01-01', effective_at) AS since FROM addresses) AS a
    ON a.customer_unique_id = o.customer_unique_id AND a.since <= o.purchased_at
