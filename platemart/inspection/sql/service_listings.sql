SELECT name, url, online_order, book_table FROM $parsed_listings WHERE offers_service
