SELECT
    name_key,
    url_key,
    CASE lower(trim(online_order, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS online_order,
    CASE lower(trim(book_table, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS book_table,
    careful_rating AS rating,
    vote_count AS votes,
    careful_cost AS cost_for_two,
    CASE WHEN NOT lacks_phone THEN trim(phone, ' ') END AS phone,
    [lower(trim(t, ' ')) FOR t IN string_split(cuisines, ',') IF trim(t, ' ') <> ''] AS cuisines,
    trim(listed_in_type, ' ') AS listed_in_type,
    trim(listed_in_city, ' ') AS listed_in_city
FROM $parsed_listings
