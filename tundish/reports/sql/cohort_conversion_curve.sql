-- uses: journeys
SELECT channel, cohort_week, horizon_days, count(*) AS visitors,
       count(*) FILTER (signed_up AND signup_date - landing_date BETWEEN 0 AND horizon_days)
           AS signups,
       count(*) FILTER (started_trial AND trial_date - landing_date BETWEEN 0 AND horizon_days)
           AS trials,
       count(*) FILTER (converted_paid AND paid_date - landing_date BETWEEN 0 AND horizon_days)
           AS paid,
       paid * 100 / visitors AS paid_pct,
       cohort_week + 6 + horizon_days <= DATE '2025-12-31' AS is_mature
FROM (
    SELECT *, date_trunc('week', landing_date)::DATE AS cohort_week,
           unnest([1, 7, 14, 30, 60, 90]) AS horizon_days
    FROM journeys
    WHERE landing_date IS NOT NULL
)
GROUP BY 1, 2, 3
