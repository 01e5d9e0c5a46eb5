-- Without fact_id, which is generated.
WITH
    restaurants AS (SELECT name, url FROM stored_dim_restaurant UNION ALL SELECT name, url FROM $build_dim_restaurant),
    locations AS (SELECT phone FROM stored_dim_location UNION ALL $build_dim_location),
    cuisine_pairs AS (SELECT dishes_liked, cuisines FROM stored_dim_cuisine UNION ALL $build_dim_cuisine),
    types AS (SELECT listed_in_type FROM stored_dim_type UNION ALL $build_dim_type)
SELECT * FROM $matched_member_values WHERE COLUMNS(['name', 'phone', 'cuisines', 'listed_in_type']) IS NOT NULL
