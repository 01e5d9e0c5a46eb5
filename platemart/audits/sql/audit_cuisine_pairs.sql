SELECT *
FROM (SELECT DISTINCT dish_liked, cuisines FROM listings_raw) AS pair
WHERE NOT EXISTS (
    FROM stored_dim_cuisine AS member
    WHERE (pair.dish_liked <> member.dishes_liked OR pair.cuisines <> member.cuisines) IS NOT TRUE
)
