SELECT name, address, rating, votes
FROM $fresh_star
WHERE rating IS NOT NULL AND name IS NOT NULL
ORDER BY rating DESC, votes DESC NULLS FIRST, name, address NULLS LAST
LIMIT 10
