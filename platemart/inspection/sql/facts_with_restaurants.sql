SELECT fact_id, name, address, cost_for_two, rating, votes
FROM stored_fact_restaurant JOIN stored_dim_restaurant USING (restaurant_id)
