SELECT 'raw' AS side, trim(phone, ' ') AS phone FROM listings_raw
UNION
SELECT 'dim', trim(phone, ' ') FROM stored_dim_location
