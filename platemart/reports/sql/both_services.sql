SELECT name, address, online_order, book_table, cuisines, approx_cost
FROM listings_raw
WHERE lower(trim(COLUMNS(['online_order', 'book_table']), ' ')) = 'yes'
