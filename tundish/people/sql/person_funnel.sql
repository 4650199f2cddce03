-- uses: journeys, identity_stitching
WITH people AS (
    SELECT first(channel ORDER BY landing_date NULLS LAST, event_id) AS first_channel,
           first(device ORDER BY landing_date NULLS LAST, event_id) AS first_device,
           count(DISTINCT event_id) AS n_journeys, count(DISTINCT device) AS n_devices,
           bool_or(signed_up) AS signed_up, bool_or(started_trial) AS started_trial,
           bool_or(converted_paid) AS converted_paid
    FROM journeys LEFT JOIN identity_stitching USING (visitor_id)
    WHERE visitor_id IS NOT NULL
    GROUP BY coalesce(person_id, visitor_id)
)
SELECT first_channel AS channel, first_device AS device,
       count(*) AS persons, sum(n_journeys)::BIGINT AS journeys,
       count(*) FILTER (signed_up) AS signups, count(*) FILTER (started_trial) AS trials,
       count(*) FILTER (converted_paid) AS paid, count(*) FILTER (n_devices > 1) AS cross_device,
       paid * 100 / persons AS conversion_pct
FROM people
GROUP BY 1, 2
