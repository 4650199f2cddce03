-- uses: journeys
SELECT visitor_id, event_id, partner_id, channel, device, signup_date,
       DATE '2025-12-31' - signup_date AS days_stalled
FROM journeys ANTI JOIN (SELECT visitor_id FROM journeys WHERE depth >= 2) USING (visitor_id)
WHERE visitor_id IS NOT NULL AND signed_up AND signup_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY signup_date DESC, event_id) = 1
    AND days_stalled > 7
