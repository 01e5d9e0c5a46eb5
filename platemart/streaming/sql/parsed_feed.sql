-- Each feed record once, parsed like a listing.
WITH listings_raw AS (SELECT DISTINCT * FROM listing_feed)
SELECT * FROM $parsed_listings
