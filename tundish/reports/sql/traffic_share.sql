-- uses: journeys
SELECT dimension, value, count(*) AS visitors, count(*) FILTER (converted_paid) AS paid,
       visitors * 100 / (SELECT count(*) FROM journeys) AS traffic_pct,
       paid * 100 / (SELECT nullif(count(*), 0) FROM journeys WHERE converted_paid) AS paid_pct
FROM journeys
UNPIVOT INCLUDE NULLS (value FOR dimension IN (partner_id, channel, country, device, dropped_at))
GROUP BY 1, 2
