-- Without fact_id, which is generated.
SELECT * EXCLUDE (url) FROM $preview_strict_load
