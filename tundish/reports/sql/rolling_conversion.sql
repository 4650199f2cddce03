-- uses: journeys
WITH days AS (
    SELECT partner_id, channel, landing_date,
           count(*) AS visitors, count(*) FILTER (converted_paid) AS paid
    FROM journeys
    WHERE landing_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, (sum(visitors) OVER week)::BIGINT AS visitors_7d,
       (sum(visitors) OVER weeks)::BIGINT AS visitors_28d,
       sum(paid) OVER week * 100 / visitors_7d AS conversion_7d_pct,
       sum(paid) OVER weeks * 100 / visitors_28d AS conversion_28d_pct
FROM days
WINDOW week AS (PARTITION BY partner_id, channel ORDER BY landing_date
        RANGE INTERVAL 6 DAY PRECEDING),
    weeks AS (PARTITION BY partner_id, channel ORDER BY landing_date
        RANGE INTERVAL 27 DAY PRECEDING)
