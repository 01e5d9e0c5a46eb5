SELECT nullif(cuisine, '\N') AS cuisine, avg_cost FROM $budget_cuisines
