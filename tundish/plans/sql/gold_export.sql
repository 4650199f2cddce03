-- uses: funnel_overview, dropoff_analysis, time_to_convert, experiment_results
WITH lines (report, a, b, c, sort_value, direction) AS (
    SELECT 'funnel_overview', channel, partner_id, NULL, pct_overall_conversion, -1
    FROM funnel_overview
    UNION ALL
    SELECT 'dropoff_analysis', dropped_at, channel, device, visitors_dropped, -1
    FROM dropoff_analysis
    UNION ALL
    SELECT 'time_to_convert', channel, NULL, NULL, avg_days_full_journey, 1 FROM time_to_convert
    UNION ALL
    SELECT 'experiment_results', test_name, NULL, NULL, lift_pp, -1 FROM experiment_results
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY sort_value * direction, a, b, c) AS line_no,
       nullif(a, '') AS key_1, nullif(b, '') AS key_2, nullif(c, '') AS key_3, sort_value
FROM lines
