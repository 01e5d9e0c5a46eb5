-- Without type_id, which is generated.
SELECT DISTINCT listed_in_type FROM listings_raw
