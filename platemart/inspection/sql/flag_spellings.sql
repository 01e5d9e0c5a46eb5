SELECT DISTINCT online_order, book_table FROM listings_raw
