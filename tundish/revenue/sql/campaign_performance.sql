-- uses: unique_hits
WITH visits AS (
    SELECT visitor_id, hit_at, hit_id,
           list_filter(string_split(regexp_extract(page_url, '^[^?#]*\?([^#]*)', 1), '&'),
               lambda parameter: split_part(parameter, '=', 1) = 'utm_campaign')[1][14:] AS campaign
    FROM unique_hits
    WHERE hit_type = 'visit'
), entries AS (
    SELECT * FROM visits
    WHERE campaign <> ''
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY hit_at, hit_id) = 1
), results AS (
    SELECT campaign, count(DISTINCT entries.visitor_id) AS n,
           count(DISTINCT paid.visitor_id) AS n_paid
    FROM entries
    LEFT JOIN (SELECT * FROM unique_hits WHERE hit_type = 'paid') AS paid
        ON paid.visitor_id = entries.visitor_id AND paid.hit_at >= entries.hit_at
    GROUP BY 1
), costs AS (
    SELECT campaign, sum(cost_cents)::BIGINT AS cents
    FROM (SELECT DISTINCT * FROM channel_spend)
    WHERE campaign IS NOT NULL
    GROUP BY 1
)
SELECT campaign, coalesce(n, 0) AS visitors, coalesce(n_paid, 0) AS payers,
       coalesce(cents, 0) AS cost_cents, cost_cents / nullif(payers, 0) AS cost_per_payer_cents
FROM results FULL JOIN costs USING (campaign)
