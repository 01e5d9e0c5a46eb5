WITH members AS $member_keys, refs AS (
    SELECT
        unnest(['restaurant', 'location', 'cuisine', 'type']) AS dimension,
        unnest([restaurant_id, location_id, cuisine_id, type_id]) AS id
    FROM stored_fact_restaurant
), findings AS (
    SELECT dimension, 'valid' AS finding FROM refs SEMI JOIN members USING (dimension, id)
    UNION ALL SELECT dimension, if(id IS NULL, 'null', 'dangling') FROM refs ANTI JOIN members USING (dimension, id)
    UNION ALL SELECT dimension, 'unused' FROM members ANTI JOIN refs USING (dimension, id)
    UNION ALL SELECT unnest(['restaurant', 'location', 'cuisine', 'type']), NULL
)
SELECT
    dimension,
    count(*) FILTER (finding = 'valid') AS valid_refs,
    count(*) FILTER (finding = 'null') AS null_refs,
    count(*) FILTER (finding = 'dangling') AS dangling_refs,
    count(*) FILTER (finding = 'unused') AS unused_members
FROM findings
GROUP BY dimension
