-- uses: one_row_per_visitor
WITH subscribers AS (
    SELECT visitor_id, channel, date_trunc('month', min(paid_at))::DATE AS cohort_month
    FROM payments LEFT JOIN one_row_per_visitor USING (visitor_id)
    WHERE visitor_id IS NOT NULL AND amount_cents > 0
    GROUP BY 1, 2
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY channel, cohort_month) AS cohort_size FROM subscribers
), months AS (
    SELECT channel, cohort_month, date_diff('month', cohort_month, paid_at::DATE)::INT AS month_no,
           cohort_size, count(DISTINCT visitor_id) FILTER (amount_cents > 0) AS n_active,
           n_active * 100 / cohort_size AS retention_pct, sum(amount_cents)::BIGINT AS revenue_cents
    FROM sized JOIN (SELECT DISTINCT * FROM payments) USING (visitor_id)
    WHERE paid_at >= cohort_month
    GROUP BY 1, 2, 3, 4
)
SELECT *,
       sum(revenue_cents) OVER (PARTITION BY channel, cohort_month ORDER BY month_no) / cohort_size
           AS value_per_subscriber_cents
FROM months
