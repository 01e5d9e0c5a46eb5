WITH normalised AS (
    SELECT
        lower(trim(listed_in_city, ' ')) AS city,
        lower(trim(listed_in_type, ' ')) AS listing_type,
        lower(trim(online_order, ' ')) AS ordering,
        lower(trim(book_table, ' ')) AS booking,
        CASE WHEN name IS NOT NULL AND address IS NOT NULL THEN [name_key, address_key] END AS outlet,
        lacks_phone
    FROM $parsed_listings
)
SELECT
    ['city_type', 'city', 'type', 'all'][grouping(city, listing_type) + 1] AS grain,
    city,
    listing_type,
    count(*) AS listings,
    count(DISTINCT outlet) AS restaurants,
    count(*) FILTER (ordering = 'yes') AS online,
    count(*) FILTER (ordering = 'no') AS offline,
    count(*) FILTER (booking = 'yes') AS bookable,
    count(*) FILTER (ordering = 'yes' AND lacks_phone) AS online_missing_phone,
    count(*) FILTER (ordering = 'no' AND lacks_phone) AS offline_missing_phone
FROM normalised
GROUP BY CUBE (city, listing_type)
HAVING count(*) > 0
