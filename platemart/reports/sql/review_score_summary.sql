WITH lists AS (
    SELECT DISTINCT
        name_key, address_key, reviews_list,
        max(careful_rating) OVER (PARTITION BY name_key, address_key) AS listed_rating
    FROM $parsed_listings
    WHERE name_key IS NOT NULL AND address_key IS NOT NULL
), scores AS (
    SELECT *, unnest(regexp_extract_all(reviews_list, '\(''Rated ([0-9]\.[0-9])''', 1))::DECIMAL(2, 1) AS score
    FROM lists
)
SELECT name_key, address_key, count(*) AS reviews, sum(score * 10) / (count(*) * 10) AS avg_score, listed_rating
FROM scores
GROUP BY ALL
