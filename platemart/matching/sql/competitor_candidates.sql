-- Every pair of outlets that could be competitors, by comparing all outlets of a neighbourhood.
WITH outlets AS (
    SELECT
        lower(trim(location, ' ')) AS location_key, name_key, address_key,
        list_distinct(flatten(list(dish_set))) AS dishes
    FROM $parsed_listings
    WHERE address_key IS NOT NULL AND len(dish_set) > 0
    GROUP BY ALL
)
SELECT
    location_key, own.name_key, own.address_key,
    other.name_key AS other_name_key,
    other.address_key AS other_address_key,
    len(list_intersect(own.dishes, other.dishes)) / len(list_distinct(own.dishes || other.dishes)) AS similarity
FROM outlets AS own JOIN outlets AS other USING (location_key)
WHERE own.name_key <> other.name_key AND similarity >= 0.25
