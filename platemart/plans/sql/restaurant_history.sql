WITH observations AS (
    SELECT name_key, url_key, seen_at, [lower(trim(t, ' ')) FOR t IN [address, online_order, book_table]] AS details
    FROM $parsed_feed
    WHERE name_key IS NOT NULL AND url_key IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name_key, url_key, seen_at)
), changes AS (
    SELECT * FROM observations
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY name_key, url_key ORDER BY seen_at)
)
SELECT
    name_key,
    url_key,
    seen_at AS valid_from,
    lead(seen_at) OVER (PARTITION BY name_key, url_key ORDER BY seen_at) AS valid_to,
    details[1] AS address,
    details[2] AS online_order,
    details[3] AS book_table
FROM changes
