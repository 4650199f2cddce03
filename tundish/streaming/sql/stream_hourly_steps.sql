SELECT date_trunc('hour', hit_at) AS hour_start, channel, count(*) AS n_hits,
       count(*) FILTER (hit_type = 'visit') AS visits,
       count(*) FILTER (hit_type = 'signup') AS signups,
       count(*) FILTER (hit_type = 'trial') AS trials, count(*) FILTER (hit_type = 'paid') AS paid
FROM (SELECT DISTINCT * FROM site_hits)
WHERE received_at <= hit_at + INTERVAL 2 HOUR
GROUP BY 1, 2
