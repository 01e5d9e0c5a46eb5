SELECT *, TIMESTAMP '2024-05-31 10:00:00' AS created_at FROM $build_dim_restaurant
