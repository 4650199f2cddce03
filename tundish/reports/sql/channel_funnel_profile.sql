SELECT grouping(channel) = 1 AS is_total, channel,
       count(visited) AS visitors, count(*) FILTER (signed_up) AS signups,
       count(*) FILTER (started_trial) AS trials, count(*) FILTER (converted_paid) AS paid,
       round_even(signups / nullif(visitors, 0) * 100 * 10, 0) / 10 AS visit_to_signup,
       round_even(trials / nullif(signups, 0) * 100 * 10, 0) / 10 AS signup_to_trial,
       round_even(paid / nullif(trials, 0) * 100 * 10, 0) / 10 AS trial_to_paid,
       round_even(paid / nullif(visitors, 0) * 100 * 100, 0) / 100 AS overall_conv
FROM funnel_events
GROUP BY ROLLUP (channel)
HAVING grouping(channel) = 1 OR channel IS NOT NULL
