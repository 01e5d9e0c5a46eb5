SELECT name_key, url_key, record_id, seen_at, address, online_order, book_table, rate, votes, phone, approx_cost
FROM $latest_records
