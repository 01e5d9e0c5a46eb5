SELECT DISTINCT name, url FROM $looked_up_listings WHERE restaurant_id IS NULL
