WITH amounts (label, amount) AS (SELECT cuisines, plain_cost FROM $parsed_listings)
SELECT label AS cuisines, mean AS avg_cost_for_two
FROM $mean_per_label
WHERE lower(trim(label, ' ')) IN ('north indian', 'south indian')
