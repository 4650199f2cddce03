-- uses: journeys
WITH exported AS (
    SELECT visitor_id, arg_max(funnel_stage, depth) AS stage FROM journeys GROUP BY 1
), tracked AS (
    SELECT visitor_id, ['visited', 'signed_up', 'trialing', 'converted'][
               max(list_position(['visit', 'signup', 'trial', 'paid'], hit_type))] AS stage
    FROM site_hits
    WHERE hit_type IN ('visit', 'signup', 'trial', 'paid') AND hit_at < TIMESTAMP '2026-01-01'
    GROUP BY 1
), billed AS (
    SELECT DISTINCT visitor_id, true AS is_billed
    FROM payments
    WHERE amount_cents > 0 AND paid_at < TIMESTAMP '2026-01-01'
)
SELECT coalesce(exported.stage, 'absent') AS export_stage,
       coalesce(tracked.stage, 'absent') AS hit_stage,
       is_billed IS TRUE AS has_payment, count(*) AS n_visitors
FROM exported FULL JOIN tracked USING (visitor_id) FULL JOIN billed USING (visitor_id)
WHERE visitor_id IS NOT NULL
GROUP BY 1, 2, 3
