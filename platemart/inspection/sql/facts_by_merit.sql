SELECT * FROM stored_fact_restaurant WHERE rating IS NOT NULL ORDER BY rating DESC, votes DESC NULLS FIRST, fact_id
