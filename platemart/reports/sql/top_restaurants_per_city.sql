WITH outlets AS (
    SELECT listed_in_city AS city, name_key, address_key, careful_rating, vote_count
    FROM $parsed_listings
    WHERE COLUMNS(['listed_in_city', 'name_key', 'address_key', 'careful_rating']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, name_key, address_key ORDER BY careful_rating DESC, vote_count DESC NULLS LAST
    ) = 1
)
SELECT
    city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY careful_rating DESC, vote_count DESC NULLS LAST, name_key, address_key
    ) AS INTEGER) AS place,
    name_key,
    address_key,
    careful_rating AS rating,
    vote_count AS votes
FROM outlets
QUALIFY place <= 10
