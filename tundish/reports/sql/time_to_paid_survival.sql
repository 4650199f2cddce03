-- uses: journeys
WITH watched AS (
    SELECT channel, depth = 3 AND paid_date <= DATE '2025-12-31' AS has_paid,
           if(has_paid, paid_date, DATE '2025-12-31') - landing_date AS days
    FROM journeys
    WHERE landing_date <= DATE '2025-12-31' AND (depth < 3 OR paid_date >= landing_date)
), steps AS (
    SELECT DISTINCT channel, days,
           count(*) OVER (PARTITION BY channel ORDER BY days DESC) AS at_risk,
           count(*) FILTER (has_paid) OVER (PARTITION BY channel, days) AS n_paid
    FROM watched
)
SELECT *, 1 - product(1 - n_paid / at_risk) OVER (PARTITION BY channel ORDER BY days) AS paid_share
FROM steps
WHERE n_paid > 0
