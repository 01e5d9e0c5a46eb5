SELECT
    count(*) AS listings,
    count(plain_cost) AS with_cost_for_two,
    count(whole_rating) AS with_rating,
    count(vote_count) AS with_votes
FROM $parsed_listings
