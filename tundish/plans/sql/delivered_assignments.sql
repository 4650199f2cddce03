-- The assignments as a CSV file carries them: empty text cannot be told from null.
SELECT nullif(visitor_id, '') AS visitor_id, nullif(test_name, '') AS test_name,
       nullif(variant, '') AS variant, converted
FROM ab_tests
