-- uses: delivered_journeys as funnel_events, delivered_assignments as ab_tests
-- uses: table_sizes, kpi_summary
SELECT kpi AS item, subject, detail, value FROM kpi_summary
UNION ALL
SELECT table_name, NULL, NULL, n_rows FROM table_sizes
UNION ALL
SELECT 'order_violations', NULL, NULL, count(*) FILTER (started_trial AND NOT signed_up)
FROM funnel_events
