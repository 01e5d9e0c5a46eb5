-- Every listing with every combination of the stored members it matches; a null id where it matches none.
WITH members AS $member_keys
SELECT listing.*, r.id AS restaurant_id, l.id AS location_id, c.id AS cuisine_id, t.id AS type_id
FROM $keyed_listings AS listing
LEFT JOIN members AS r ON r.dimension = 'restaurant' AND r.match_key = restaurant_key
LEFT JOIN members AS l ON l.dimension = 'location' AND l.match_key = location_key
LEFT JOIN members AS c ON c.dimension = 'cuisine' AND c.match_key = cuisine_key
LEFT JOIN members AS t ON t.dimension = 'type' AND t.match_key = type_key
