-- uses: journeys, journey_upsert
SELECT channel, partner_id,
       count(*) FILTER (is_final) AS visitors,
       count(*) FILTER (is_final AND signed_up) AS signups,
       count(*) FILTER (is_final AND started_trial) AS trials,
       count(*) FILTER (is_final AND converted_paid) AS paid,
       visitors - count(*) FILTER (NOT is_final) AS visitors_change,
       paid - count(*) FILTER (NOT is_final AND converted_paid) AS paid_change
FROM (
    SELECT DISTINCT *, false AS is_final FROM journeys
    UNION ALL BY NAME
    SELECT *, true AS is_final FROM journey_upsert
)
GROUP BY 1, 2
