-- uses: unique_hits
SELECT visitor_id, ['visited', 'signed_up', 'trialing', 'converted'][max(place)] AS funnel_stage,
       first(hit_at ORDER BY place DESC, hit_at) AS stage_since,
       min(hit_at) AS first_seen_at, max(hit_at) AS last_seen_at,
       last(channel ORDER BY hit_at, hit_id) AS last_channel
FROM (SELECT *, list_position(['visit', 'signup', 'trial', 'paid'], hit_type) AS place
    FROM unique_hits)
WHERE place > 0
GROUP BY 1
