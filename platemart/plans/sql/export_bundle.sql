WITH exported (dataset, fields) AS (
    SELECT 'listings_raw', list_value(*COLUMNS(*)) FROM listings_raw
    UNION ALL SELECT 'dim_restaurant', [
        restaurant_id::TEXT, name, address, online_order, book_table, url, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g')
    ] FROM stored_dim_restaurant
    UNION ALL SELECT 'dim_location', [location_id::TEXT, phone] FROM stored_dim_location
    UNION ALL SELECT 'dim_cuisine', [cuisine_id::TEXT, dishes_liked, cuisines] FROM stored_dim_cuisine
    UNION ALL SELECT 'dim_type', [type_id::TEXT, listed_in_type] FROM stored_dim_type
    UNION ALL SELECT 'fact_restaurant', list_value(*COLUMNS(*)) FROM $facts_as_text
    UNION ALL SELECT 'top_rated_restaurants', [name, address, regexp_replace(rating::TEXT, '\.0$', ''), votes::TEXT]
    FROM $top_rated_restaurants
    UNION ALL SELECT 'top_cuisines_by_city', [city, cuisine, total_orders::TEXT] FROM $cuisines_by_city
    UNION ALL SELECT 'avg_cost_by_type', [restaurant_type, printf('%.2f', avg_cost_for_two)] FROM $avg_cost_by_type
    UNION ALL SELECT 'budget_friendly_cuisines', [cuisine, printf('%.2f', avg_cost)] FROM $budget_cuisines_raw_token
    UNION ALL SELECT 'top_cities_by_restaurant_count', [city, total_restaurants::TEXT] FROM $top_cities
    -- An empty dataset is reported too.
    UNION ALL SELECT unnest([
        'listings_raw', 'dim_restaurant', 'dim_location', 'dim_cuisine', 'dim_type', 'fact_restaurant',
        'top_rated_restaurants', 'top_cuisines_by_city', 'avg_cost_by_type', 'budget_friendly_cuisines',
        'top_cities_by_restaurant_count'
    ]), NULL
), measured AS (
    SELECT dataset, [length(nullif(field, '\N')) FOR field IN fields] AS lengths FROM exported
)
SELECT
    dataset,
    count(lengths) AS records,
    CAST(coalesce(sum(len(lengths) - list_count(lengths)), 0) AS BIGINT) AS null_fields,
    CAST(coalesce(sum(list_sum(lengths)), 0) AS BIGINT) AS characters
FROM measured
GROUP BY dataset
