SELECT count(*) AS total_delivery_restaurants FROM $parsed_listings WHERE offers_service
