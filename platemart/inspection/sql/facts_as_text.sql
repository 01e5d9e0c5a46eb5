SELECT regexp_replace(CAST(COLUMNS(*) AS TEXT), '\.0$', '') FROM stored_fact_restaurant
