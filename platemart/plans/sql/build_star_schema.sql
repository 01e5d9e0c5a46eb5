-- Without fact_id, which is generated.
SELECT * FROM $fresh_star WHERE COLUMNS(['name', 'phone', 'cuisines', 'listed_in_type']) IS NOT NULL
