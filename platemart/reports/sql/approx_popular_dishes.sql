-- Without estimation: the exact counts, which the sketches give too as long as they hold all dishes.
SELECT dish, count(*) AS mentions, CAST(sum(mentions) OVER () AS BIGINT) AS total_mentions
FROM (SELECT unnest(dish_set) AS dish FROM $parsed_listings)
GROUP BY dish
QUALIFY mentions >= 0.0045 * total_mentions
