-- uses: journeys
WITH days AS (
    SELECT channel, landing_date, count(*) AS visitors, count(*) FILTER (signed_up) AS signups
    FROM journeys
    WHERE landing_date IS NOT NULL
    GROUP BY 1, 2
), baselines AS (
    SELECT *, sum(visitors) OVER past AS size, sum(signups) OVER past / size AS p
    FROM days
    WINDOW past AS (PARTITION BY channel ORDER BY landing_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT channel, landing_date, visitors, signups / visitors AS signup_rate, p AS baseline_rate,
       if(p > 0 AND p < 1, (signup_rate - p) / sqrt(p * (1 - p) / visitors), NULL) AS z,
       CASE WHEN z IS NULL OR size < 100 THEN 'unknown'
            WHEN z < -3.29 THEN 'drop' WHEN z > 3.29 THEN 'spike' ELSE 'normal' END AS verdict
FROM baselines
