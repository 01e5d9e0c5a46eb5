SELECT
    name_key,
    count(DISTINCT address_key) AS outlets,
    count(*) AS listings,
    count(DISTINCT lower(trim(listed_in_city, ' '))) AS cities,
    round(median(careful_rating), 2) AS median_rating
FROM $parsed_listings
WHERE name_key <> '' AND address_key <> ''
GROUP BY name_key
HAVING outlets >= 2
