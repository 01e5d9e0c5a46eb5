SELECT name, url, vote_count AS votes FROM $parsed_listings ORDER BY vote_count DESC NULLS LAST, name, url LIMIT 10
