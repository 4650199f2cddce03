-- uses: one_row_per_visitor
WITH members AS (
    SELECT visitor_id, {channel: channel, month: date_trunc('month', landing_date)::DATE} AS cohort
    FROM one_row_per_visitor
    WHERE landing_date IS NOT NULL
), cohorts AS (
    SELECT cohort, count(*) AS visitors FROM members GROUP BY 1
), costs AS (
    SELECT {channel: channel, month: date_trunc('month', spend_date)::DATE} AS cohort,
           sum(cost_cents) AS cost
    FROM (SELECT DISTINCT * FROM channel_spend)
    GROUP BY 1
), income AS (
    SELECT cohort, greatest(date_diff('month', cohort.month, paid_at::DATE), 0) AS age, amount_cents
    FROM members JOIN (SELECT DISTINCT * FROM payments) USING (visitor_id)
    UNION ALL
    SELECT cohort, 0, 0 FROM cohorts
), earned AS (
    SELECT *, sum(amount_cents) OVER (PARTITION BY cohort ORDER BY age) AS so_far FROM income
)
SELECT cohorts.cohort.channel AS channel, cohorts.cohort.month AS cohort_month, visitors,
       coalesce(cost, 0)::BIGINT AS cost_cents, sum(amount_cents)::BIGINT AS revenue_cents,
       min(age) FILTER (so_far >= coalesce(cost, 0))::INT AS payback_months
FROM cohorts
JOIN earned ON earned.cohort IS NOT DISTINCT FROM cohorts.cohort
LEFT JOIN costs ON costs.cohort IS NOT DISTINCT FROM cohorts.cohort
GROUP BY 1, 2, 3, 4
