WITH tests AS (
    SELECT test_name,
           count(*) FILTER (variant = 'control') AS control_n,
           count(*) FILTER (variant = 'treatment') AS treatment_n,
           count(*) - control_n - treatment_n AS other_n,
           count(DISTINCT visitor_id) FILTER (variant = 'control')
               + count(DISTINCT visitor_id) FILTER (variant = 'treatment')
               - count(DISTINCT visitor_id) FILTER (variant IN ('control', 'treatment'))
                   AS n_in_both
    FROM ab_tests
    GROUP BY 1
), planned AS (
    SELECT tests.*, experiments.test_name IS NOT NULL AS is_registered,
           if(treatment_pct BETWEEN 1 AND 99, treatment_pct, 50) AS planned_pct,
           nullif(control_n + treatment_n, 0) * planned_pct / 100 AS treatment_due,
           control_n + treatment_n - treatment_due AS control_due
    FROM tests LEFT JOIN experiments ON tests.test_name = experiments.test_name
)
SELECT * EXCLUDE (treatment_due, control_due),
       (control_n - control_due) ** 2 / control_due
           + (treatment_n - treatment_due) ** 2 / treatment_due AS chi_squared,
       (chi_squared > 10.828) IS TRUE AS is_mismatch
FROM planned
