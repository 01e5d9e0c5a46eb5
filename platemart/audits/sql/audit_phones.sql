SELECT DISTINCT phone
FROM listings_raw
WHERE trim(phone, ' ') NOT IN (SELECT trim(phone, ' ') FROM stored_dim_location)
