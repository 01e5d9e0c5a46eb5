SELECT name_key, url_key, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*) AS records
FROM $parsed_feed
ANTI JOIN stored_dim_restaurant AS member
    ON name_key = lower(trim(member.name, ' ')) AND url_key = lower(trim(member.url, ' '))
WHERE name_key IS NOT NULL AND url_key IS NOT NULL
GROUP BY ALL
