-- uses: unique_hits
WITH conversions AS (
    SELECT visitor_id, min(hit_at) AS paid_at FROM unique_hits WHERE hit_type = 'paid' GROUP BY 1
), touches AS (
    SELECT channel, visitor_id, 0.5 ** (epoch(paid_at - hit_at) / (7 * 86400)) AS weight,
           row_number() OVER (PARTITION BY visitor_id ORDER BY hit_at, hit_id) AS place
    FROM unique_hits JOIN conversions USING (visitor_id)
    WHERE hit_type = 'visit' AND hit_at BETWEEN paid_at - INTERVAL 90 DAY AND paid_at
), shares AS (
    SELECT *, count(*) OVER payer AS n, weight / sum(weight) OVER payer AS decayed
    FROM touches
    WINDOW payer AS (PARTITION BY visitor_id)
)
SELECT channel, count(*) AS n_touches,
       count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = n) AS last_touch,
       sum(1 / n) AS linear_credit, sum(decayed) AS decay_credit
FROM shares
GROUP BY 1
