-- The reload's members are the first load's again, so both copies are made at once: odd ids first, even ids later.
WITH
    stored_dim_restaurant AS (
        SELECT *, unnest([2 * n - 1, 2 * n]) AS restaurant_id
        FROM (SELECT *, row_number() OVER () AS n FROM $build_dim_restaurant)
    ),
    stored_dim_location AS (
        SELECT *, unnest([2 * n - 1, 2 * n]) AS location_id
        FROM (SELECT *, row_number() OVER () AS n FROM $build_dim_location)
    ),
    stored_dim_cuisine AS (
        SELECT *, unnest([2 * n - 1, 2 * n]) AS cuisine_id
        FROM (SELECT *, row_number() OVER () AS n FROM $build_dim_cuisine)
    ),
    stored_dim_type AS (
        SELECT *, unnest([2 * n - 1, 2 * n]) AS type_id
        FROM (SELECT *, row_number() OVER () AS n FROM $build_dim_type)
    ),
    combinations AS (SELECT *, [restaurant_id, location_id, cuisine_id, type_id] AS ids FROM $load_fact_left),
    before_reload AS (SELECT * FROM combinations WHERE [id FOR id IN ids IF id % 2 = 0] = []),
    loads AS (
        SELECT 1 AS load_no, * FROM before_reload WHERE list_count(ids) = 4
        UNION ALL SELECT 2, * FROM before_reload
        UNION ALL SELECT 3, * FROM combinations WHERE list_count(ids) = 4
    )
SELECT
    load_no,
    listed_in_type,
    count(*) AS facts,
    count(DISTINCT restaurant_id) AS restaurant_ids,
    count(DISTINCT location_id) AS location_ids,
    count(DISTINCT cuisine_id) AS cuisine_ids
FROM loads LEFT JOIN stored_dim_type USING (type_id)
GROUP BY ALL
