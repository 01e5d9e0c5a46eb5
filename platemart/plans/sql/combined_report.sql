WITH sections (use_case, slots) AS (
    SELECT 'Top Rated Restaurants', [name, address, regexp_replace(rating::TEXT, '\.0$', ''), votes::TEXT]
    FROM $top_rated_restaurants
    UNION ALL SELECT 'Top Cuisines per City', [city, cuisine, total_orders::TEXT] FROM $cuisines_by_city
    UNION ALL SELECT 'Avg Cost per Type', [restaurant_type, printf('%.2f', avg_cost_for_two)] FROM $avg_cost_by_type
    UNION ALL SELECT 'Budget Cuisines', [cuisine, printf('%.2f', avg_cost)] FROM $budget_cuisines_raw_token
    UNION ALL SELECT 'Delivery & Missing Phones', [total_delivery_restaurants::TEXT, missing_phone_count::TEXT]
    FROM $service_phone_summary
    UNION ALL SELECT 'Both Services', [name, address, online_order, book_table, approx_cost] FROM $both_services
    UNION ALL SELECT 'North/South Indian', [cuisines, printf('%.2f', avg_cost_for_two)] FROM $single_cuisine_cost
    UNION ALL SELECT 'Recently Added Restaurants', [name, address, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g')]
    FROM $recently_added
    UNION ALL SELECT 'Top Cities by Restaurant Count', [city, total_restaurants::TEXT] FROM $top_cities
    UNION ALL SELECT 'Top Cities with Most Restaurants', [city, total_restaurants::TEXT] FROM $top_cities
)
SELECT use_case, slots[1] AS column1, slots[2] AS column2, slots[3] AS column3, slots[4] AS column4, slots[5] AS column5
FROM sections
