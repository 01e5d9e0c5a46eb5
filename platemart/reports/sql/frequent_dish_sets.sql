-- Each frequent set, with every outlet that has it, is extended by that outlet's later dishes.
WITH RECURSIVE liked AS (
    SELECT DISTINCT [name_key, address_key] AS outlet, unnest(dish_set) AS dish
    FROM $parsed_listings
    WHERE name_key IS NOT NULL AND address_key IS NOT NULL
), held (outlet, items, outlets) AS (
    SELECT outlet, []::TEXT[], count(*) OVER () FROM (SELECT DISTINCT outlet FROM liked)
    UNION ALL
    SELECT outlet, list_append(items, dish), outlets
    FROM held JOIN liked USING (outlet)
    WHERE dish > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, dish) >= greatest(5, outlets / 500)
)
SELECT
    array_to_string(items, ',') AS dishes,
    CAST(len(items) AS INTEGER) AS set_size,
    count(*) AS restaurants,
    count(*) / outlets AS support
FROM held
WHERE len(items) > 0
GROUP BY items, outlets
