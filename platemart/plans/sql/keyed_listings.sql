-- The parsed listings with their four match keys, in the form of member_keys.
SELECT
    *,
    [name_key, url_key] AS restaurant_key,
    [trim(phone, ' ')] AS location_key,
    [trim(dish_liked, ' '), trim(cuisines, ' ')] AS cuisine_key,
    [trim(listed_in_type, ' ')] AS type_key
FROM $parsed_listings
