-- The row count of each table that a refresh stores.
-- uses: funnel_overview, dropoff_analysis, time_to_convert, experiment_results
SELECT 'bronze_funnel_events' AS table_name, count(*) AS n_rows FROM funnel_events
UNION ALL SELECT 'bronze_ab_tests', count(*) FROM ab_tests
UNION ALL SELECT 'silver_funnel', count(*) FROM funnel_events
UNION ALL SELECT 'gold_funnel_overview', count(*) FROM funnel_overview
UNION ALL SELECT 'gold_dropoff_analysis', count(*) FROM dropoff_analysis
UNION ALL SELECT 'gold_time_to_convert', count(*) FROM time_to_convert
UNION ALL SELECT 'gold_ab_test_results', count(*) FROM experiment_results
