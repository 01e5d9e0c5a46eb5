SELECT count(*) AS delivery_with_missing_phone FROM $parsed_listings WHERE offers_service AND lacks_phone
