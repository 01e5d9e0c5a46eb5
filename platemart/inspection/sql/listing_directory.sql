SELECT name, address, location AS neighbourhood, listed_in_city AS city, url FROM listings_raw
