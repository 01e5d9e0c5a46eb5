WITH lines (member, link) AS (
    SELECT [name_key, address_key], regexp_replace(unnest(string_split(phone, chr(10))), '[^0-9]', '', 'g')
    FROM $parsed_listings
    WHERE name_key IS NOT NULL AND address_key IS NOT NULL
), memberships AS (
    SELECT DISTINCT * FROM lines WHERE length(link) >= 7
)
SELECT
    member[1] AS name_key,
    member[2] AS address_key,
    least_link AS network,
    count(*) OVER (PARTITION BY least_link) AS network_size
FROM $member_groups
