-- Without estimation: the exact counts, which the sketches give too as long as they hold all of a city's values.
SELECT
    listed_in_city AS city,
    count(*) AS listings,
    count(DISTINCT [name_key, address_key]) FILTER (name IS NOT NULL AND address IS NOT NULL) AS restaurants,
    count(DISTINCT lower(trim(phone, ' '))) AS phones
FROM $parsed_listings
WHERE city IS NOT NULL
GROUP BY ALL
