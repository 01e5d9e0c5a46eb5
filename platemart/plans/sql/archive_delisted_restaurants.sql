WITH restaurants AS (
    SELECT restaurant_id, name IS NOT NULL AND url IS NOT NULL AND NOT EXISTS (
        FROM listings_raw AS listing
        WHERE lower(trim(listing.name, ' ')) = lower(trim(member.name, ' '))
            AND lower(trim(listing.url, ' ')) = lower(trim(member.url, ' '))
    ) AS goes
    FROM stored_dim_restaurant AS member
), facts AS (
    SELECT fact.*, coalesce(goes, false) AS goes
    FROM stored_fact_restaurant AS fact LEFT JOIN restaurants USING (restaurant_id)
), verdicts (table_name, row_id, goes) AS (
    SELECT 'dim_restaurant', restaurant_id, goes FROM restaurants
    UNION ALL SELECT 'fact_restaurant', fact_id, goes FROM facts
    UNION ALL SELECT 'dim_location', location_id, bool_and(goes)
    FROM stored_dim_location LEFT JOIN facts USING (location_id) GROUP BY location_id
    UNION ALL SELECT 'dim_cuisine', cuisine_id, bool_and(goes)
    FROM stored_dim_cuisine LEFT JOIN facts USING (cuisine_id) GROUP BY cuisine_id
    UNION ALL SELECT 'dim_type', type_id, bool_and(goes)
    FROM stored_dim_type LEFT JOIN facts USING (type_id) GROUP BY type_id
)
SELECT table_name, row_id, if(goes, 'archived', 'live') AS state FROM verdicts
