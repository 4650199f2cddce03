-- uses: journeys, funnel_overview, time_to_convert, experiment_results
WITH speeds AS (
    SELECT max(avg_days_full_journey) FILTER (channel = 'referral') AS referral,
           max(avg_days_full_journey) FILTER (channel = 'paid_social') AS social
    FROM time_to_convert
), candidates (kpi, subject, detail, value) AS (
    SELECT 'best_channel', channel, NULL,
           ((2 * sum(hundredths) + count(hundredths)) // (2 * count(hundredths))) / 100
    FROM (SELECT channel, (pct_overall_conversion * 100)::BIGINT AS hundredths FROM funnel_overview)
    WHERE hundredths IS NOT NULL
    GROUP BY channel
    UNION ALL
    SELECT 'biggest_leak', dropped_at, NULL, count(*) FROM journeys WHERE depth < 3 GROUP BY 2
    UNION ALL
    SELECT 'best_experiment', test_name, NULL, lift_pp FROM experiment_results
    UNION ALL
    SELECT 'best_device', device, NULL, round(sum(converted_paid::INT) * 100 / count(*), 2)
    FROM journeys GROUP BY 2
    UNION ALL
    SELECT 'best_channel_device', channel, device,
           round(sum(converted_paid::INT) * 100 / count(*), 2)
    FROM journeys GROUP BY 2, 3
    UNION ALL
    SELECT 'faster_channel', if(referral < social, 'referral', 'paid_social'), NULL,
           least(referral, social)
    FROM speeds WHERE referral + social IS NOT NULL
)
SELECT * FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kpi ORDER BY value DESC, subject, detail) = 1
