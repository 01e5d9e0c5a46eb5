SELECT approx_cost, plain_cost AS cost, careful_cost, count(*) AS row_count FROM $parsed_listings GROUP BY ALL
