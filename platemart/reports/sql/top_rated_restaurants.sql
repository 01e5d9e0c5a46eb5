SELECT name, address, rating, votes
FROM $facts_with_restaurants
WHERE rating IS NOT NULL
ORDER BY rating DESC, votes DESC NULLS FIRST, name NULLS LAST, address NULLS LAST
LIMIT 10
