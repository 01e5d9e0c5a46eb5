SELECT listed_in_city AS city, count(*) AS total_restaurants FROM listings_raw WHERE city IS NOT NULL GROUP BY ALL
