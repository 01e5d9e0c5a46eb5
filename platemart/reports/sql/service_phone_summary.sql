SELECT count(*) AS total_delivery_restaurants, count(*) FILTER (lacks_phone) AS missing_phone_count
FROM $parsed_listings
WHERE offers_service
