-- uses: journeys
WITH cells AS (
    SELECT month, channel, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
           count(*) FILTER (converted_paid) / count(*) AS rate
    FROM (SELECT *, date_trunc('month', landing_date)::DATE AS month FROM journeys)
    WHERE month IS NOT NULL
    GROUP BY 1, 2
), prior AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM cells
), paired AS (
    SELECT coalesce(cells.month, prior.month) AS month,
           coalesce(cells.channel, prior.channel) AS channel,
           coalesce(cells.share, 0) AS traffic_share, coalesce(prior.share, 0) AS prior_share,
           coalesce(cells.rate, prior.rate) AS paid_rate,
           coalesce(prior.rate, cells.rate) AS prior_rate
    FROM cells
    FULL JOIN prior ON cells.month = prior.month
        AND cells.channel IS NOT DISTINCT FROM prior.channel
)
SELECT *, 100 * (traffic_share - prior_share) * (paid_rate + prior_rate) / 2 AS mix_effect_pp,
       100 * (paid_rate - prior_rate) * (traffic_share + prior_share) / 2 AS rate_effect_pp
FROM paired
WHERE month IN (SELECT month FROM cells INTERSECT SELECT month FROM prior)
