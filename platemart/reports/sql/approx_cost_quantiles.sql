-- Without the three percentiles, which are estimates.
SELECT cuisine, count(*) AS listings
FROM (SELECT unnest(cuisine_set) AS cuisine FROM $parsed_listings WHERE careful_cost IS NOT NULL)
GROUP BY ALL
