-- uses: current_versions
WITH erased AS (
    SELECT event_id FROM current_versions WHERE is_deleted
), stored AS (
    SELECT 'funnel_events' AS table_name, event_id, visitor_id, NULL AS other_id FROM funnel_events
    UNION ALL SELECT 'funnel_changes', if(is_deleted, NULL, event_id), visitor_id, NULL
        FROM funnel_changes
    UNION ALL SELECT 'ab_tests', NULL, visitor_id, NULL FROM ab_tests
    UNION ALL SELECT 'site_hits', NULL, visitor_id, NULL FROM site_hits
    UNION ALL SELECT 'payments', NULL, visitor_id, NULL FROM payments
    UNION ALL SELECT 'referrals', NULL, visitor_id, referrer_id FROM referrals
    UNION ALL SELECT 'identity_links', NULL, visitor_id, other_visitor_id FROM identity_links
), forgotten AS (
    (SELECT visitor_id FROM funnel_events SEMI JOIN erased USING (event_id)
     UNION SELECT visitor_id FROM funnel_changes SEMI JOIN erased USING (event_id))
    EXCEPT SELECT visitor_id FROM current_versions WHERE NOT is_deleted
), judged AS (
    SELECT table_name, visitor_id, (visitor_id IN (FROM forgotten)) IS TRUE AS is_forgotten,
           (other_id IN (FROM forgotten)) IS TRUE AS is_other_forgotten,
           (event_id IN (FROM erased)) IS TRUE AS is_erased
    FROM stored
), decided AS (
    SELECT *, is_forgotten OR is_other_forgotten AS is_named,
           is_erased OR is_named AND table_name IN ('ab_tests', 'site_hits', 'identity_links') AS goes
    FROM judged
)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (is_named AND NOT goes) AS rows_masked,
       count(*) FILTER (NOT goes) AS rows_after,
       count(DISTINCT visitor_id) FILTER (NOT goes AND NOT is_forgotten) AS visitors_after
FROM unnest(['funnel_events', 'funnel_changes', 'ab_tests', 'site_hits', 'payments', 'referrals',
             'identity_links']) AS names(table_name)
LEFT JOIN decided USING (table_name)
GROUP BY 1
