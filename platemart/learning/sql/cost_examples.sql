-- The listings from which the cuisines' effects on the cost are learned.
SELECT lower(trim(listed_in_city, ' ')) AS city, cuisine_set, careful_cost
FROM $parsed_listings
WHERE careful_cost > 0 AND len(cuisine_set) > 0 AND listed_in_city IS NOT NULL
