-- uses: journeys, journey_upsert
SELECT nullif(partner_id, '') AS partner_id,
       year(landing_date)::INT AS year, month(landing_date)::INT AS month, count(*) AS n_rows,
       count(*) FILTER (started_trial) AS n_trials, count(*) FILTER (converted_paid) AS n_paid
FROM (
    SELECT * FROM journeys WHERE strftime(landing_date, '%Y-%m') IS DISTINCT FROM '2025-12'
    UNION ALL BY NAME
    SELECT * FROM journey_upsert WHERE strftime(landing_date, '%Y-%m') = '2025-12'
)
GROUP BY 1, 2, 3
