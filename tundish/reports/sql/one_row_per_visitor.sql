-- uses: journeys
SELECT visitor_id, event_id, partner_id, channel, country, device, landing_date,
       bool_or(signed_up IS TRUE) OVER visitor AS signed_up,
       bool_or(started_trial IS TRUE) OVER visitor AS started_trial,
       bool_or(converted_paid IS TRUE) OVER visitor AS converted_paid,
       count(DISTINCT event_id) OVER visitor AS n_journeys
FROM journeys
WHERE visitor_id IS NOT NULL
WINDOW visitor AS (PARTITION BY visitor_id)
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY landing_date NULLS LAST, event_id) = 1
