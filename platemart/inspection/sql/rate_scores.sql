SELECT rate, string_split(rate, '/')[1] AS score, count(*) AS row_count FROM listings_raw GROUP BY ALL
