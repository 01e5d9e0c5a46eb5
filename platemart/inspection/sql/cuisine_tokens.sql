SELECT cuisines, string_split(cuisines, ',') AS tokens, count(*) AS row_count FROM listings_raw GROUP BY ALL
