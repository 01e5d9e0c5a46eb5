-- DuckDB's levenshtein counts bytes, so the letters of each pair are first renamed to single bytes.
WITH names AS (
    SELECT DISTINCT address_key, name_key, string_split(name_key, '') AS letters
    FROM $parsed_listings
    WHERE name_key <> '' AND address_key <> ''
), pairs AS (
    SELECT
        address_key, a.name_key AS name_a, b.name_key AS name_b, a.letters AS letters_a, b.letters AS letters_b,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM names AS a JOIN names AS b USING (address_key)
    WHERE a.name_key < b.name_key
)
SELECT address_key, name_a, name_b, CAST(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
) AS INTEGER) AS distance
FROM pairs
WHERE distance <= 2
