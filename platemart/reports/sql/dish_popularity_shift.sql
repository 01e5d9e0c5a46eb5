WITH lists AS (
    SELECT
        dish_set,
        lower(trim(listed_in_type, ' ')) AS kind,
        count(*) FILTER (kind = 'buffet') OVER () AS buffets,
        count(*) FILTER (kind = 'delivery') OVER () AS deliveries
    FROM $parsed_listings
    WHERE len(dish_set) > 0 AND kind IN ('buffet', 'delivery')
), counts AS (
    SELECT dish, buffets, deliveries, count(*) FILTER (kind = 'buffet') AS b, count(*) FILTER (kind = 'delivery') AS d
    FROM (SELECT *, unnest(dish_set) AS dish FROM lists WHERE buffets > 0 AND deliveries > 0)
    GROUP BY ALL
)
SELECT
    CAST(row_number() OVER (ORDER BY abs(b * deliveries - d * buffets) DESC, dish) AS INTEGER) AS place,
    dish,
    b / buffets AS buffet_share,
    d / deliveries AS delivery_share,
    buffet_share - delivery_share AS shift
FROM counts
QUALIFY place <= 5
