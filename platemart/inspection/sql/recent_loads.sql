SELECT created_at, count(*) AS members FROM $recently_added GROUP BY ALL
