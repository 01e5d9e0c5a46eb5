-- Every stored member with its match key, a list of texts. The key is null if a part of it is.
SELECT dimension, id, CASE WHEN list_count(parts) = len(parts) THEN [trim(p, ' ') FOR p IN parts] END AS match_key
FROM (
    SELECT 'restaurant', restaurant_id, [lower(name), lower(url)] FROM stored_dim_restaurant
    UNION ALL SELECT 'location', location_id, [phone] FROM stored_dim_location
    UNION ALL SELECT 'cuisine', cuisine_id, [dishes_liked, cuisines] FROM stored_dim_cuisine
    UNION ALL SELECT 'type', type_id, [listed_in_type] FROM stored_dim_type
) AS members (dimension, id, parts)
