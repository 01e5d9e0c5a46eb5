SELECT restaurant_id, name, address, created_at
FROM stored_dim_restaurant
WHERE created_at >= TIMESTAMP '2024-02-29 10:00:00'
