-- Without location_id, which is generated.
SELECT DISTINCT phone FROM listings_raw
