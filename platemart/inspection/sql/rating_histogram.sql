SELECT whole_rating AS rating, count(*) AS listings FROM $parsed_listings GROUP BY ALL
