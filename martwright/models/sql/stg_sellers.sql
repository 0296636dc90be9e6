SELECT seller_id, zip_code_prefix, tidy_city AS city, upper(state) AS state
FROM newest_sellers LEFT JOIN title_cased_cities USING (city)
