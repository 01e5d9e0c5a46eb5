-- Without the competitor's name and address, since any of several equally similar ones may be returned.
SELECT location_key, name_key, address_key, similarity
FROM $competitor_candidates
QUALIFY row_number() OVER (PARTITION BY location_key, name_key, address_key ORDER BY similarity DESC) <= 5
