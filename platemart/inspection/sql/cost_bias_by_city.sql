WITH amounts (label, amount) AS (
    SELECT {city: listed_in_city, careful: unnest([false, true])}, unnest([plain_cost, careful_cost])
    FROM $parsed_listings
)
SELECT
    label.city AS listed_in_city,
    max(mean) FILTER (NOT label.careful) AS avg_cost,
    max(mean) FILTER (label.careful) AS avg_cost_with_thousands
FROM $mean_per_label
GROUP BY ALL
