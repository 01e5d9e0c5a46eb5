WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY cuisine) AS outlets
    FROM (
        SELECT DISTINCT [name_key, address_key] AS outlet, unnest(cuisine_set) AS cuisine
        FROM $parsed_listings
        WHERE name_key IS NOT NULL AND address_key IS NOT NULL
    )
)
SELECT
    a.cuisine AS cuisine_a,
    b.cuisine AS cuisine_b,
    count(*) AS restaurants,
    count(*) * (SELECT count(DISTINCT outlet) FROM offers) / (a.outlets * b.outlets) AS lift
FROM offers AS a JOIN offers AS b ON a.outlet = b.outlet AND a.cuisine < b.cuisine
GROUP BY a.cuisine, b.cuisine, a.outlets, b.outlets
