SELECT
    url, restaurant_id, location_id, cuisine_id, type_id,
    plain_cost AS cost_for_two, whole_rating AS rating, vote_count AS votes
FROM $looked_up_listings
WHERE name IS NOT NULL
