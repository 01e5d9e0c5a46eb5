-- Without predicted_cuisine, which is learned.
SELECT
    url,
    address,
    nullif(lower(trim(regexp_extract(cuisines, '[^, ][^,]*'), ' ')), '') AS cuisine,
    (length(address) % 5 = 0) IS TRUE AS held_out
FROM listings_raw
WHERE dish_liked IS NOT NULL
