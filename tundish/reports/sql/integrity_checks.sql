-- uses: journeys
SELECT partner_id, count(*) AS n_rows,
       count(*) FILTER (started_trial AND NOT signed_up) AS trial_without_signup,
       count(*) FILTER (converted_paid AND NOT started_trial) AS paid_without_trial,
       count(*) FILTER (list_count([signed_up, started_trial, converted_paid]) < 3) AS null_flag,
       count(*) FILTER (has_bad_date) AS unreadable_date,
       count(*) FILTER (signed_up AND signup_date IS NULL OR started_trial AND trial_date IS NULL
           OR converted_paid AND paid_date IS NULL) AS flag_without_date,
       count(*) FILTER (signed_up IS NOT TRUE AND signup_date IS NOT NULL
           OR started_trial IS NOT TRUE AND trial_date IS NOT NULL
           OR converted_paid IS NOT TRUE AND paid_date IS NOT NULL) AS date_without_flag,
       count(*) FILTER (least(time_to_signup_days, time_to_trial_days, time_to_paid_days) < 0)
           AS negative_gap,
       count(*) - count(DISTINCT event_id) AS extra_copies
FROM journeys
GROUP BY 1
