WITH listed AS (
    SELECT DISTINCT lower(trim(COLUMNS(['name', 'url', 'address', 'online_order', 'book_table']), ' '))
    FROM listings_raw
), stored AS (
    SELECT DISTINCT lower(trim(COLUMNS(['name', 'url', 'address', 'online_order', 'book_table']), ' '))
    FROM stored_dim_restaurant
), versions AS (
    SELECT * EXCLUDE (side), string_agg(side, ' ' ORDER BY side) AS sides
    FROM (SELECT *, 'listed' AS side FROM listed UNION ALL BY NAME SELECT *, 'stored' AS side FROM stored)
    GROUP BY ALL
)
SELECT
    name AS name_key,
    url AS url_key,
    CASE
        WHEN bool_and(sides = 'listed') THEN 'added'
        WHEN bool_and(sides = 'stored') THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    count(*) FILTER (sides = 'listed') AS new_versions,
    count(*) FILTER (sides = 'stored') AS old_versions
FROM versions
WHERE name IS NOT NULL AND url IS NOT NULL
GROUP BY name, url
HAVING new_versions + old_versions > 0
