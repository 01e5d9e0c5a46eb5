-- Without cost_factor, which is learned.
SELECT cuisine, count(*) AS listings FROM (SELECT unnest(cuisine_set) AS cuisine FROM $cost_examples) GROUP BY ALL
