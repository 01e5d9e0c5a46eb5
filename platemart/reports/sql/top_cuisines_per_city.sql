WITH counts AS (
    SELECT city, cuisine, count(*) AS listings
    FROM (SELECT listed_in_city AS city, unnest(cuisine_set) AS cuisine FROM $parsed_listings)
    GROUP BY ALL
)
SELECT
    city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY listings DESC, cuisine) AS INTEGER) AS place,
    cuisine,
    listings,
    listings / total_restaurants AS share
FROM counts JOIN $top_cities USING (city)
QUALIFY place <= 5
