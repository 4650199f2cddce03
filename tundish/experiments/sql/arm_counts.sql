-- Each test's arm sizes and conversions, its rates c and t, and its pooled z statistic.
SELECT test_name,
       count(*) FILTER (variant = 'control') AS control_n,
       count(*) FILTER (variant = 'treatment') AS treatment_n,
       count(*) FILTER (variant = 'control' AND converted) AS control_converted,
       count(*) FILTER (variant = 'treatment' AND converted) AS treatment_converted,
       control_converted / nullif(control_n, 0) AS c,
       treatment_converted / nullif(treatment_n, 0) AS t,
       1 / nullif(control_n, 0) + 1 / nullif(treatment_n, 0) AS inverse_sizes,
       (control_converted + treatment_converted) / nullif(control_n + treatment_n, 0) AS pooled,
       (t - c) / nullif(sqrt(pooled * (1 - pooled) * inverse_sizes), 0) AS z
FROM ab_tests
GROUP BY 1
