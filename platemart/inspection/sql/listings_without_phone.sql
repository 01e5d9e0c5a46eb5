SELECT name, url, phone FROM $parsed_listings WHERE lacks_phone
