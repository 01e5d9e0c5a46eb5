WITH cells AS (SELECT *, true AS present FROM listings_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*)))
SELECT
    column_name,
    count(present) FILTER (cell IS NULL) AS "nulls",
    count(*) FILTER (trim(cell, ' ') = '') AS blanks,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell)) AS max_length
FROM (DESCRIBE listings_raw) LEFT JOIN cells USING (column_name)
GROUP BY column_name
