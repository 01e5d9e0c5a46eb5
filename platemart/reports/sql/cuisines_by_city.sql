SELECT cuisine, city, count(*) AS total_orders FROM $cuisine_city_pairs GROUP BY ALL
