SELECT listed_in_city, listed_in_type, count(*) AS listings FROM listings_raw GROUP BY ALL
