WITH amounts (label, amount) AS (
    SELECT trim(unnest(string_split(cuisines, ',')), ' '), careful_cost
    FROM $parsed_listings
    WHERE approx_cost IS NOT NULL
)
SELECT label AS cuisine, mean AS avg_cost FROM $mean_per_label
