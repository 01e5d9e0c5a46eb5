SELECT 'phones' AS audit, phone AS value1, NULL AS value2 FROM $audit_phones
UNION ALL SELECT 'cuisine_pairs', * FROM $audit_cuisine_pairs
UNION ALL SELECT 'types', *, NULL FROM $audit_types
UNION ALL SELECT 'restaurants', * FROM $audit_restaurants
UNION ALL SELECT 'cuisine_lookup', * FROM $audit_cuisine_lookup
