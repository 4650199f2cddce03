-- The journeys as a CSV file carries them: empty text cannot be told from null.
SELECT * REPLACE (
           nullif(event_id, '') AS event_id, nullif(visitor_id, '') AS visitor_id,
           nullif(partner_id, '') AS partner_id, nullif(channel, '') AS channel,
           nullif(country, '') AS country, nullif(device, '') AS device,
           nullif(landing_date, '') AS landing_date, nullif(signup_date, '') AS signup_date,
           nullif(trial_date, '') AS trial_date, nullif(paid_date, '') AS paid_date)
FROM funnel_events
