-- uses: unique_hits
WITH marked AS (
    SELECT *, (hit_at <= lag(hit_at) OVER (PARTITION BY visitor_id ORDER BY hit_at, hit_id)
               + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM unique_hits
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY hit_at, hit_id)
               AS session_no
    FROM marked
)
SELECT visitor_id, session_no, min(hit_at) AS started_at, max(hit_at) AS ended_at,
       count(*) AS n_hits,
       count(*) FILTER (hit_type IN ('signup', 'trial', 'paid')) AS n_steps,
       max(channel) FILTER (opens) AS channel, max(device) FILTER (opens) AS device
FROM numbered
GROUP BY 1, 2
