SELECT created_at, created_at + INTERVAL 3 MONTH AS three_months_on, count(*) AS row_count
FROM stored_dim_restaurant
GROUP BY ALL
