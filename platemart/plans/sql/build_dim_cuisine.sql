-- Without cuisine_id, which is generated.
SELECT DISTINCT dish_liked AS dishes_liked, cuisines FROM listings_raw
