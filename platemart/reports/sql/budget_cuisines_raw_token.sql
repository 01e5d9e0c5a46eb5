WITH amounts (label, amount) AS (
    SELECT unnest(string_split(cuisines, ',')), careful_cost FROM $parsed_listings WHERE approx_cost IS NOT NULL
)
SELECT trim(label, ' ') AS cuisine, mean AS avg_cost FROM $mean_per_label
