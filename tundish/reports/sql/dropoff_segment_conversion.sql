-- uses: journeys
SELECT DISTINCT dropped_at, channel, device,
       count(*) OVER (PARTITION BY channel, device, depth) AS visitors_dropped,
       visitors_dropped * 100 / count(dropped_at) OVER () AS pct_of_all_leavers,
       visitors_dropped * 100 / count(*) OVER (segment ORDER BY depth DESC) AS step_loss_pct,
       count(*) FILTER (converted_paid) OVER segment * 100 / count(*) OVER segment
           AS segment_conversion_rate
FROM journeys
WINDOW segment AS (PARTITION BY channel, device)
QUALIFY dropped_at IS NOT NULL
