SELECT name, url, phone, dish_liked, cuisines, listed_in_type
FROM listings_raw
WHERE list_count([name, url, phone, dish_liked, cuisines, listed_in_type]) < 6
