WITH outlets AS (
    SELECT listed_in_city AS city, name_key, address_key, max(careful_rating) AS rating, min(careful_cost) AS cost
    FROM $parsed_listings
    WHERE COLUMNS(['listed_in_city', 'name_key', 'address_key', 'careful_rating']) IS NOT NULL AND careful_cost > 0
    GROUP BY ALL
)
SELECT *
FROM outlets AS own
WHERE NOT EXISTS (
    FROM outlets AS rival
    WHERE rival.city = own.city AND rival.rating >= own.rating AND rival.cost <= own.cost
        AND (rival.rating > own.rating OR rival.cost < own.cost)
)
