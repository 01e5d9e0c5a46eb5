-- The listings beside the keys, numbers and token sets that the queries read out of their text.
SELECT
    * EXCLUDE (numbers),
    lower(trim(name, ' ')) AS name_key,
    lower(trim(url, ' ')) AS url_key,
    lower(trim(address, ' ')) AS address_key,
    TRY_CAST(round(numbers[1]) AS BIGINT) AS plain_cost,
    TRY_CAST(round(numbers[2]) AS BIGINT) AS careful_cost,
    CAST(round(numbers[3]) AS DOUBLE) AS whole_rating,
    CAST(round(numbers[3], 1) AS DOUBLE) AS careful_rating,
    TRY_CAST(round(numbers[4]) AS BIGINT) AS vote_count,
    list_distinct([nullif(lower(trim(t, ' ')), '') FOR t IN string_split(cuisines, ',')]) AS cuisine_set,
    list_distinct([nullif(lower(trim(t, ' ')), '') FOR t IN string_split(dish_liked, ',')]) AS dish_set,
    lower(online_order) = 'yes' OR lower(book_table) = 'yes' AS offers_service,
    phone IS NULL OR trim(phone, ' ') = '' OR phone ILIKE '%not%available%' AS lacks_phone
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(t) AS DECIMAL(38, 12)) END
        FOR t IN [approx_cost, replace(approx_cost, ',', ''), split_part(rate, '/', 1), votes]
    ] AS numbers
    FROM listings_raw
)
