-- Without type_id, which is generated for the added members.
SELECT type_id AS stored_id, listed_in_type FROM stored_dim_type
UNION ALL
SELECT DISTINCT NULL, trim(listed_in_type, ' ') FROM $audit_types
