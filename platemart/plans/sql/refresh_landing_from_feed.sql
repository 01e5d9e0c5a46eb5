SELECT * EXCLUDE (record_id, seen_at, arrived_at) FROM (SELECT DISTINCT * FROM listing_feed)
