-- uses: delivered_journeys as funnel_events, delivered_assignments as ab_tests
-- uses: table_sizes
SELECT table_name, n_rows,
       if(table_name LIKE 'gold%' OR n_rows = 0, NULL, '2026-01-02T00:00:00') AS min_stamp,
       min_stamp AS max_stamp
FROM table_sizes
