-- uses: journeys
WITH gaps AS (
    SELECT channel, converted_paid, signup_date - landing_date AS first_gap,
           trial_date - signup_date AS second_gap, paid_date - trial_date AS third_gap
    FROM journeys
), measures AS (
    SELECT channel, count(*) AS total_visitors,
           avg(first_gap) AS avg_days_visit_to_signup,
           median(first_gap) AS med_days_visit_to_signup,
           avg(second_gap) AS avg_days_signup_to_trial,
           median(second_gap) AS med_days_signup_to_trial,
           avg(third_gap) AS avg_days_trial_to_paid, median(third_gap) AS med_days_trial_to_paid,
           avg(first_gap + second_gap + third_gap) FILTER (converted_paid) AS avg_days_full_journey
    FROM gaps
    GROUP BY 1
)
SELECT channel, total_visitors, round(COLUMNS('^..._days_.*$'), 1) + 0 AS '\0'
FROM measures
