WITH listings_raw AS (SELECT DISTINCT * FROM listing_feed)
SELECT * FROM $cuisines_by_city
