SELECT * REPLACE (coalesce(created_at, TIMESTAMP '2024-05-31 10:00:00') AS created_at) FROM stored_dim_restaurant
