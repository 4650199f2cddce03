-- uses: journeys
WITH trial_days AS (
    SELECT partner_id, trial_date, trial_date + unnest(range(30))::INT AS day,
           least(trial_date + 30, if(converted_paid, paid_date, NULL)) AS closed_on
    FROM journeys
    WHERE started_trial AND trial_date IS NOT NULL
)
SELECT partner_id, day, count(*) AS n_open, count(*) FILTER (day = trial_date) AS n_started,
       count(*) FILTER (day + 1 = closed_on) AS n_last_day
FROM trial_days
WHERE day < closed_on
GROUP BY 1, 2
