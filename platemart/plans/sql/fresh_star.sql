-- matched_member_values against dimensions that are built from the listings themselves.
WITH
    restaurants AS $build_dim_restaurant,
    locations AS $build_dim_location,
    cuisine_pairs AS $build_dim_cuisine,
    types AS $build_dim_type
SELECT * FROM $matched_member_values
