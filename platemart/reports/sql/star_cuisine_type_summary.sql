WITH described AS (
    SELECT
        *,
        unnest(list_distinct([nullif(lower(trim(t, ' ')), '') FOR t IN string_split(cuisines, ',')])) AS cuisine,
        CASE WHEN rating BETWEEN 0 AND 5 AND votes > 0 THEN votes END AS weight
    FROM stored_fact_restaurant
    JOIN stored_dim_type USING (type_id)
    JOIN stored_dim_cuisine USING (cuisine_id)
    LEFT JOIN stored_dim_restaurant USING (restaurant_id)
    LEFT JOIN stored_dim_location USING (location_id)
)
SELECT
    lower(trim(listed_in_type, ' ')) AS listing_type,
    cuisine,
    count(*) AS facts,
    count(DISTINCT [lower(trim(name, ' ')), lower(trim(address, ' '))])
        FILTER (name IS NOT NULL AND address IS NOT NULL) AS restaurants,
    count(DISTINCT lower(trim(phone, ' '))) AS phones,
    sum(cost_for_two) / count(cost_for_two) AS avg_cost,
    sum(rating * weight) / sum(weight) AS weighted_rating
FROM described
GROUP BY ALL
