WITH RECURSIVE raked AS (
    SELECT 0 AS done, partner_id, converted_paid, 1::DOUBLE AS weight,
           [channel, device, country] AS traits,
           [count(*) OVER (PARTITION BY channel) / count(*) OVER (),
            count(*) OVER (PARTITION BY device) / count(*) OVER (),
            count(*) OVER (PARTITION BY country) / count(*) OVER ()] AS targets
    FROM funnel_events
    UNION ALL
    SELECT done + 1, partner_id, converted_paid,
           weight * targets[done % 3 + 1] * sum(weight) OVER (PARTITION BY partner_id)
               / sum(weight) OVER (PARTITION BY partner_id, traits[done % 3 + 1]),
           traits, targets
    FROM raked
    WHERE done < 60
)
SELECT partner_id, count(*) AS visitors,
       count(*) FILTER (converted_paid) * 100 / count(*) AS raw_pct,
       sum(if(converted_paid, weight, 0)) * 100 / sum(weight) AS adjusted_pct,
       sum(weight) ** 2 / sum(weight ** 2) AS effective_visitors
FROM raked
WHERE done = 60
GROUP BY 1
