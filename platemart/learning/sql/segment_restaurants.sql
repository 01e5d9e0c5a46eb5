-- Without segment, which is learned.
SELECT restaurant_id, avg(ln(cost_for_two)) AS log_cost, avg(rating) AS avg_rating, avg(ln(votes + 1)) AS log_votes
FROM stored_fact_restaurant
WHERE restaurant_id IS NOT NULL AND cost_for_two > 0 AND rating BETWEEN 0 AND 5 AND votes >= 0
GROUP BY restaurant_id
