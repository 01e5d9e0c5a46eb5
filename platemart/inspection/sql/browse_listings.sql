SELECT * FROM listings_raw
