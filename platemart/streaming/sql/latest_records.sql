-- The record of each listing page that was seen last.
SELECT *
FROM $parsed_feed
WHERE name_key IS NOT NULL AND url_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key, url_key ORDER BY seen_at DESC NULLS LAST, record_id DESC) = 1
