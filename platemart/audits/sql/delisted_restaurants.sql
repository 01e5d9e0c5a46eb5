SELECT name, url, count(*) AS members
FROM stored_dim_restaurant ANTI JOIN $looked_up_listings USING (restaurant_id)
GROUP BY ALL
