SELECT url, unnest(string_split(dish_liked, ',')) AS dish FROM listings_raw
