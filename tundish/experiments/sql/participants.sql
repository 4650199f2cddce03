-- The visitors who were seen in exactly one arm of a named test.
SELECT test_name, visitor_id, min(variant) AS variant, min(variant) = 'treatment' AS treated,
       bool_or(converted IS TRUE) AS converted
FROM ab_tests
WHERE test_name IS NOT NULL AND visitor_id IS NOT NULL AND variant IN ('control', 'treatment')
GROUP BY 1, 2
HAVING count(DISTINCT variant) = 1
