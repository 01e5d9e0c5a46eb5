WITH dishes AS (
    SELECT
        CASE list_sort(cuisine_set)
            WHEN ['north indian'] THEN 'north'
            WHEN ['south indian'] THEN 'south'
            WHEN ['north indian', 'south indian'] THEN 'both'
        END AS offer,
        unnest(dish_set) AS dish,
        careful_cost
    FROM $parsed_listings
), amounts (label, amount) AS (
    SELECT [offer, dish], careful_cost FROM dishes WHERE offer IS NOT NULL
)
SELECT label[1] AS offer, label[2] AS dish, row_count AS listings, mean AS avg_cost FROM $mean_per_label
