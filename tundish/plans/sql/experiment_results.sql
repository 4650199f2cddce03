WITH tests AS (
    SELECT test_name,
           nullif(count(*) FILTER (variant = 'control'), 0) AS control_n,
           nullif(count(*) FILTER (variant = 'treatment'), 0) AS treatment_n,
           sum(converted::INT) FILTER (variant = 'control') AS control_wins,
           sum(converted::INT) FILTER (variant = 'treatment') AS treatment_wins
    FROM ab_tests
    GROUP BY 1
), rates AS (
    SELECT test_name, control_n, treatment_n,
           round(control_wins * 100 / control_n, 2) AS control_conv_rate,
           round(treatment_wins * 100 / treatment_n, 2) AS treatment_conv_rate,
           treatment_conv_rate - control_conv_rate AS lift
    FROM tests
)
SELECT * EXCLUDE (lift),
       round(lift, 2) + 0 AS lift_pp,
       round(lift * 100 / nullif(control_conv_rate, 0), 1) + 0 AS lift_relative_pct,
       if(least(control_n, treatment_n) < 100, 'underpowered', 'sufficient') AS sample_size_flag
FROM rates
