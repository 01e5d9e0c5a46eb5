SELECT
    CAST(seen_at AS DATE) AS seen_day,
    count(*) AS records,
    count(*) FILTER (arrived_at > seen_at + INTERVAL 24 HOUR) AS late_records,
    count(*) FILTER (offers_service) AS service_listings,
    count(*) FILTER (offers_service AND lacks_phone) AS missing_phone
FROM $parsed_feed
WHERE seen_at IS NOT NULL
GROUP BY ALL
