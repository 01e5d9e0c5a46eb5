WITH amounts (label, amount) AS (SELECT listed_in_type, plain_cost FROM $parsed_listings WHERE plain_cost IS NOT NULL)
SELECT label AS restaurant_type, mean AS avg_cost_for_two FROM $mean_per_label
