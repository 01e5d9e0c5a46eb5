SELECT name, url, cuisines, approx_cost
FROM listings_raw
WHERE lower(trim(cuisines, ' ')) IN ('north indian', 'south indian')
