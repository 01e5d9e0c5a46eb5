SELECT listed_in_city, trim(listed_in_city, ' ') AS trimmed, count(*) AS row_count FROM listings_raw GROUP BY ALL
