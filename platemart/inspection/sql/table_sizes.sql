SELECT 'listings_raw' AS table_name, count(*) AS row_count FROM listings_raw
UNION ALL SELECT 'dim_restaurant', count(*) FROM stored_dim_restaurant
UNION ALL SELECT 'dim_location', count(*) FROM stored_dim_location
UNION ALL SELECT 'dim_cuisine', count(*) FROM stored_dim_cuisine
UNION ALL SELECT 'dim_type', count(*) FROM stored_dim_type
UNION ALL SELECT 'fact_restaurant', count(*) FROM stored_fact_restaurant
