-- Without predicted_rating, which is learned.
SELECT
    url,
    address,
    CASE WHEN careful_rating BETWEEN 0 AND 5 THEN careful_rating END AS rating,
    (length(address) % 5 = 0) IS TRUE AS held_out
FROM $parsed_listings
