SELECT DISTINCT listed_in_type
FROM listings_raw
WHERE lower(trim(listed_in_type, ' ')) NOT IN (SELECT lower(trim(listed_in_type, ' ')) FROM stored_dim_type)
