WITH survivors AS (
    SELECT dimension, id, min(id) OVER (PARTITION BY dimension, match_key) AS survivor
    FROM $member_keys
    WHERE match_key IS NOT NULL
)
SELECT
    min(fact_id) AS fact_id,
    coalesce(r.survivor, fact.restaurant_id) AS restaurant_id,
    coalesce(l.survivor, fact.location_id) AS location_id,
    coalesce(c.survivor, fact.cuisine_id) AS cuisine_id,
    coalesce(t.survivor, fact.type_id) AS type_id,
    cost_for_two,
    rating,
    votes,
    count(*) AS copies
FROM stored_fact_restaurant AS fact
LEFT JOIN survivors AS r ON r.dimension = 'restaurant' AND r.id = fact.restaurant_id
LEFT JOIN survivors AS l ON l.dimension = 'location' AND l.id = fact.location_id
LEFT JOIN survivors AS c ON c.dimension = 'cuisine' AND c.id = fact.cuisine_id
LEFT JOIN survivors AS t ON t.dimension = 'type' AND t.id = fact.type_id
GROUP BY ALL
