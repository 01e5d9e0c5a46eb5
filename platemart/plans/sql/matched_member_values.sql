-- Every listing's measures with the values of each combination of members it matches. The enclosing query
-- defines the members as restaurants, locations, cuisine_pairs and types.
SELECT r.*, l.*, c.*, t.*, plain_cost AS cost_for_two, whole_rating AS rating, vote_count AS votes
FROM $keyed_listings
LEFT JOIN restaurants AS r ON name_key = lower(trim(r.name, ' ')) AND url_key = lower(trim(r.url, ' '))
LEFT JOIN locations AS l ON location_key[1] = trim(l.phone, ' ')
LEFT JOIN cuisine_pairs AS c ON cuisine_key[1] = trim(c.dishes_liked, ' ') AND cuisine_key[2] = trim(c.cuisines, ' ')
LEFT JOIN types AS t ON type_key[1] = trim(t.listed_in_type, ' ')
