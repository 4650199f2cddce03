-- uses: unique_hits
WITH landed AS (
    SELECT visitor_id, partner_id, channel, device, hit_at AS landed_at
    FROM unique_hits
    WHERE hit_type = 'visit'
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY hit_at, hit_id) = 1
), signed AS (
    SELECT *, (SELECT min(hit_at) FROM unique_hits AS h WHERE h.visitor_id = landed.visitor_id
               AND hit_type = 'signup' AND hit_at >= landed_at) AS signup_at
    FROM landed
), tried AS (
    SELECT *, (SELECT min(hit_at) FROM unique_hits AS h WHERE h.visitor_id = signed.visitor_id
               AND hit_type = 'trial' AND hit_at >= signup_at) AS trial_at
    FROM signed
), paid AS (
    SELECT *, (SELECT min(hit_at) FROM unique_hits AS h WHERE h.visitor_id = tried.visitor_id
               AND hit_type = 'paid' AND hit_at >= trial_at) AS paid_at
    FROM tried
)
SELECT *, CASE WHEN paid_at IS NOT NULL THEN 'converted' WHEN trial_at IS NOT NULL THEN 'trialing'
               WHEN signup_at IS NOT NULL THEN 'signed_up' ELSE 'visited' END AS funnel_stage
FROM paid
