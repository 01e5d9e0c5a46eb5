WITH lookups AS (
    SELECT
        unnest(['restaurant', 'location', 'cuisine', 'type']) AS dimension,
        unnest([restaurant_key, location_key, cuisine_key, type_key]) AS match_key
    FROM $keyed_listings
), member_counts AS (
    SELECT dimension, match_key, count(*) AS members FROM $member_keys GROUP BY ALL
)
SELECT
    dimension,
    CASE
        WHEN list_count(match_key) < len(match_key) THEN 'null_key'
        WHEN members IS NULL THEN 'unmatched'
        WHEN members = 1 THEN 'one'
        ELSE 'several'
    END AS outcome,
    count(*) AS listings,
    CAST(coalesce(sum(members), 0) AS BIGINT) AS matches,
    coalesce(max(members), 0) AS max_matches
FROM lookups LEFT JOIN member_counts USING (dimension, match_key)
GROUP BY ALL
