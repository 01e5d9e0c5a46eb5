-- Without restaurant_id, which is generated for the added members.
SELECT restaurant_id AS stored_id, name, address, online_order, book_table, url, created_at FROM stored_dim_restaurant
UNION ALL
SELECT NULL, *, TIMESTAMP '2024-05-31 10:00:00' FROM $build_dim_restaurant
