-- Every row of the export and of the change feed, typed and enriched. Export rows have no
-- change_id.
WITH raw AS (
    SELECT *, false AS is_deleted FROM funnel_events
    UNION ALL BY NAME
    SELECT * FROM funnel_changes
), typed AS (
    SELECT event_id, visitor_id, partner_id, channel, country, device,
           TRY_CAST(replace(regexp_extract(COLUMNS('^.*_date$'),
               '^ *([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})(?:[ T]|$)',
               1), '/', '-') AS DATE) AS '\0',
           visited, signed_up, started_trial, converted_paid,
           change_id, changed_at, received_at, is_deleted,
           list_count([raw.landing_date, raw.signup_date, raw.trial_date, raw.paid_date]) AS n_texts
    FROM raw
)
SELECT * EXCLUDE (n_texts),
       signup_date - landing_date AS time_to_signup_days,
       trial_date - signup_date AS time_to_trial_days,
       paid_date - trial_date AS time_to_paid_days,
       CASE WHEN converted_paid THEN 3 WHEN started_trial THEN 2 WHEN signed_up THEN 1 ELSE 0
       END AS depth,
       ['visited', 'signed_up', 'trialing', 'converted'][depth + 1] AS funnel_stage,
       ['visit_to_signup', 'signup_to_trial', 'trial_to_paid'][depth + 1] AS dropped_at,
       list_count([landing_date, signup_date, trial_date, paid_date]) < n_texts AS has_bad_date
FROM typed
