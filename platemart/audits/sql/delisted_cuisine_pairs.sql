WITH listed AS (SELECT DISTINCT dish_liked, cuisines FROM listings_raw WHERE coalesce(dish_liked, cuisines) IS NOT NULL)
SELECT DISTINCT dishes_liked, cuisines
FROM stored_dim_cuisine AS member
WHERE NOT EXISTS (
    FROM listed WHERE (listed.dish_liked <> member.dishes_liked OR listed.cuisines <> member.cuisines) IS NOT TRUE
)
