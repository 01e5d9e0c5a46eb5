SELECT *, CAST(NULL AS TIMESTAMP) AS created_at FROM stored_dim_location
