SELECT DISTINCT dish_liked, cuisines FROM $looked_up_listings WHERE cuisine_id IS NULL
