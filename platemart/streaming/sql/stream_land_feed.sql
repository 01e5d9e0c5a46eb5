SELECT DISTINCT * FROM listing_feed
