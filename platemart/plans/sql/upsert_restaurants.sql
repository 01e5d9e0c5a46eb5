-- Without restaurant_id, which is generated for the inserted members.
WITH winners AS $latest_records
SELECT
    member.restaurant_id AS stored_id,
    if(stored_id IS NULL, winner.name, member.name) AS name,
    if(record_id IS NULL, member.address, winner.address) AS address,
    if(record_id IS NULL, member.online_order, winner.online_order) AS online_order,
    if(record_id IS NULL, member.book_table, winner.book_table) AS book_table,
    if(stored_id IS NULL, winner.url, member.url) AS url,
    if(stored_id IS NULL, arrived_at, member.created_at) AS created_at,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN record_id IS NULL THEN 'unchanged'
        WHEN [member.address, member.online_order, member.book_table]
            IS DISTINCT FROM [winner.address, winner.online_order, winner.book_table] THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored_dim_restaurant AS member
FULL JOIN winners AS winner ON name_key = lower(trim(member.name, ' ')) AND url_key = lower(trim(member.url, ' '))
