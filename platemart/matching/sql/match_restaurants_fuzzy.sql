-- Without the link, which is a best guess: just the listings for which one is sought.
SELECT listing.name, listing.address, listing.url, count(*) AS listings
FROM $parsed_listings AS listing
ANTI JOIN stored_dim_restaurant AS member
    ON name_key = lower(trim(member.name, ' ')) AND url_key = lower(trim(member.url, ' '))
GROUP BY ALL
