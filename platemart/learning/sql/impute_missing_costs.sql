-- Without predicted_cost, which is learned.
SELECT
    url,
    address,
    CASE WHEN careful_cost > 0 THEN careful_cost END AS cost,
    (length(address) % 5 = 0) IS TRUE AS held_out
FROM $parsed_listings
