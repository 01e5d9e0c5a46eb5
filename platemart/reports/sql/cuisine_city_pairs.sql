SELECT lower(trim(unnest(string_split(cuisines, ',')), ' ')) AS cuisine, listed_in_city AS city
FROM listings_raw
WHERE listed_in_city IS NOT NULL
