SELECT DISTINCT phone
FROM stored_dim_location
WHERE trim(phone, ' ') NOT IN (SELECT trim(phone, ' ') FROM listings_raw WHERE phone IS NOT NULL)
