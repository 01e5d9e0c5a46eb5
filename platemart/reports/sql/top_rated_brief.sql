SELECT name, rating, votes FROM $top_rated_restaurants
