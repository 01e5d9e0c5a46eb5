SELECT approx_cost, replace(approx_cost, ',', '') AS without_commas, count(*) AS row_count
FROM listings_raw
GROUP BY ALL
