SELECT channel, partner_id,
       count(*) AS total_visitors,
       sum(signed_up::INT)::BIGINT AS total_signups,
       sum(started_trial::INT)::BIGINT AS total_trials,
       sum(converted_paid::INT)::BIGINT AS total_paid,
       round(total_signups * 100 / total_visitors, 2) AS pct_visit_to_signup,
       round(total_trials * 100 / nullif(total_signups, 0), 2) AS pct_signup_to_trial,
       round(total_paid * 100 / nullif(total_trials, 0), 2) AS pct_trial_to_paid,
       round(total_paid * 100 / total_visitors, 2) AS pct_overall_conversion
FROM funnel_events
GROUP BY 1, 2
