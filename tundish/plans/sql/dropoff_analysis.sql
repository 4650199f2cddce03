-- uses: journeys
WITH losses AS (
    SELECT dropped_at, count(*) AS lost FROM journeys GROUP BY 1
)
SELECT dropped_at, channel, device,
       count(*) AS visitors_dropped,
       round(visitors_dropped * 100 / any_value(lost), 2) AS pct_of_stage_dropoffs,
       if(count(converted_paid) > 0, 0::DOUBLE, NULL) AS slice_conversion_rate
FROM journeys JOIN losses USING (dropped_at)
GROUP BY 1, 2, 3
