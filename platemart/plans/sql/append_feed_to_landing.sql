SELECT * FROM listings_raw
UNION ALL
SELECT * EXCLUDE (record_id, seen_at, arrived_at) FROM listing_feed
