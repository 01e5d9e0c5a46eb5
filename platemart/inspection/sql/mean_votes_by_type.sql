WITH amounts (label, amount) AS (SELECT listed_in_type, vote_count FROM $parsed_listings)
SELECT label AS listed_in_type, mean AS avg_votes FROM $mean_per_label
