-- uses: unique_hits
WITH signups AS (
    SELECT visitor_id, min(hit_at) AS signup_at, signup_at + INTERVAL 7 DAY AS due_at
    FROM unique_hits
    WHERE hit_type = 'signup'
    GROUP BY 1
)
SELECT visitor_id, signup_at, due_at, min(hit_at) FILTER (hit_at > due_at) AS recovered_at
FROM signups LEFT JOIN (SELECT * FROM unique_hits WHERE hit_type = 'trial') USING (visitor_id)
WHERE due_at < (SELECT max(received_at) FROM site_hits)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (hit_at BETWEEN signup_at AND due_at) = 0
