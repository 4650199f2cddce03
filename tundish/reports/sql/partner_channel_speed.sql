-- uses: journeys
WITH payers AS (
    SELECT *, time_to_signup_days + time_to_trial_days + time_to_paid_days AS days
    FROM journeys
    WHERE converted_paid
)
SELECT partner_id,
       round(avg(days) FILTER (channel = 'referral'), 1) + 0 AS referral_days,
       round(avg(days) FILTER (channel = 'paid_social'), 1) + 0 AS paid_social_days,
       if(referral_days < paid_social_days, 'referral', 'paid_social') AS faster_channel,
       least(referral_days, paid_social_days) AS faster_days,
       referral_days = paid_social_days AS is_tie
FROM payers
GROUP BY 1
HAVING is_tie IS NOT NULL
