SELECT
    (SELECT greatest(max(restaurant_id), 0) FROM stored_dim_restaurant)
        + row_number() OVER (ORDER BY name, address, online_order, book_table, url) AS restaurant_id,
    *
FROM $build_dim_restaurant
