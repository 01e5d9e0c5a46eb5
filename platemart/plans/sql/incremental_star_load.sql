-- Without the four plain ids, which are generated for the added members.
WITH listings_raw AS (SELECT DISTINCT * FROM listing_feed)
SELECT
    record_id,
    min(restaurant_id) AS stored_restaurant_id,
    min(location_id) AS stored_location_id,
    min(cuisine_id) AS stored_cuisine_id,
    min(type_id) AS stored_type_id,
    plain_cost AS cost_for_two,
    whole_rating AS rating,
    vote_count AS votes
FROM $looked_up_listings
GROUP BY ALL
