SELECT name, url, listed_in_type, approx_cost FROM $parsed_listings WHERE plain_cost IS NOT NULL
