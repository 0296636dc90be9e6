-- Every city as written, and with a capital wherever a letter follows no letter or digit.
SELECT city, array_to_string([
    CASE WHEN regexp_matches(letter, '\pL') AND (place = 1 OR NOT regexp_matches(lower(city)[place - 1], '[\pL\pN]'))
        THEN upper(letter) ELSE letter END
    FOR letter, place IN string_split(lower(city), '')
], '') AS tidy_city
FROM (SELECT city FROM src_customers UNION SELECT city FROM src_sellers)
