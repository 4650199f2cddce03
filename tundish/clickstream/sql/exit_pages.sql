-- uses: unique_hits
WITH leavers AS (
    SELECT CASE WHEN bool_or(hit_type = 'trial') THEN 'trial_to_paid'
                WHEN bool_or(hit_type = 'signup') THEN 'signup_to_trial'
                ELSE 'visit_to_signup' END AS dropped_at,
           last(page_url ORDER BY hit_at, hit_id)
               FILTER (hit_type IN ('visit', 'page_view') AND page_url IS NOT NULL) AS url
    FROM unique_hits
    GROUP BY visitor_id
    HAVING count(*) FILTER (hit_type = 'paid') = 0
), pages AS (
    SELECT dropped_at, regexp_extract(url, '^[^?#]*') AS page, count(*) AS n_leavers
    FROM leavers
    WHERE url IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, n_leavers * 100 / sum(n_leavers) OVER (PARTITION BY dropped_at) AS pct_of_step,
       rank() OVER (PARTITION BY dropped_at ORDER BY n_leavers DESC) AS page_rank
FROM pages
