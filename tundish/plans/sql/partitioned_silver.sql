-- uses: journeys
SELECT nullif(partner_id, '') AS partner_id,
       year(landing_date)::INT AS year, month(landing_date)::INT AS month,
       count(*) AS n_rows, count(*) FILTER (converted_paid) AS n_paid,
       min(landing_date) AS first_landing, max(landing_date) AS last_landing
FROM journeys
GROUP BY 1, 2, 3
