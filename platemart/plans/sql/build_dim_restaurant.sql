-- Without restaurant_id, which is generated.
SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw
