SELECT 'raw' AS side, listed_in_type FROM listings_raw
UNION
SELECT 'dim', listed_in_type FROM stored_dim_type
