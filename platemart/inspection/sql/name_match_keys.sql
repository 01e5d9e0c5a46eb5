SELECT name, name_key, count(*) AS row_count FROM $parsed_listings GROUP BY ALL
