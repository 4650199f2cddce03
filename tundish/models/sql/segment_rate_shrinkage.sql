WITH segments AS (
    SELECT partner_id, channel, country, device,
           count(*) AS visitors, count(*) FILTER (converted_paid) AS paid,
           (SELECT count(*) FILTER (converted_paid) / count(*) FROM funnel_events) AS p
    FROM funnel_events
    GROUP BY 1, 2, 3, 4
), fits AS (
    SELECT m,
           sum(lgamma(paid + m * p) + lgamma(visitors - paid + m * (1 - p)) - lgamma(visitors + m)
                  - lgamma(m * p) - lgamma(m * (1 - p)) + lgamma(m)) AS likelihood
    FROM (SELECT *, 1 << unnest(range(13))::INT AS m FROM segments WHERE p > 0 AND p < 1)
    GROUP BY 1
), best AS (
    SELECT coalesce(min(m), 1) FROM fits
    WHERE likelihood >= (SELECT max(likelihood) FROM fits) - 1e-6
)
SELECT * EXCLUDE (p), (paid + prior_strength * p) * 100 / (visitors + prior_strength) AS shrunk_pct
FROM (SELECT *, (SELECT * FROM best) AS prior_strength FROM segments)
