WITH memberships (member, link) AS (
    SELECT DISTINCT url_key, if(name_key <> '' AND address_key <> '', [name_key, address_key], [url_key])
    FROM $parsed_listings
    WHERE url_key <> ''
)
SELECT member AS url_key, min(member) OVER same_group AS group_url, count(*) OVER same_group AS group_size
FROM $member_groups
WINDOW same_group AS (PARTITION BY least_link)
