-- uses: delivered_journeys, delivered_assignments
SELECT *, '2026-01-01T00:00:00' AS _ingested_at
FROM (
    SELECT 'bronze_funnel_events' AS source_table, * FROM delivered_journeys
    UNION ALL BY NAME
    SELECT 'bronze_ab_tests' AS source_table, * FROM delivered_assignments
)
