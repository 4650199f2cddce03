WITH segments AS (
    SELECT ['channel_device', 'channel', 'device'][grouping(channel, device) + 1] AS level,
           channel, device, count(*) AS visitors, count(*) FILTER (converted_paid) AS paid,
           round(paid * 100 / visitors, 2) AS conv_rate
    FROM funnel_events
    GROUP BY GROUPING SETS ((channel), (device), (channel, device))
)
SELECT *, rank() OVER (PARTITION BY level ORDER BY conv_rate DESC) AS best_rank,
       rank() OVER (PARTITION BY level ORDER BY conv_rate) AS worst_rank
FROM segments
