-- uses: journeys
SELECT date_trunc('month', coalesce(landing_date, spend_date))::DATE AS month, partner_id, channel,
       count(event_id) AS visitors, count(*) FILTER (converted_paid) AS paid,
       coalesce(sum(cents), 0)::BIGINT AS cost_cents,
       cost_cents / nullif(visitors, 0) AS cost_per_visitor_cents,
       cost_cents / nullif(paid, 0) AS cac_cents
FROM (
    SELECT DISTINCT * FROM journeys
    UNION ALL BY NAME
    SELECT DISTINCT * RENAME (cost_cents AS cents) FROM channel_spend
)
WHERE coalesce(landing_date, spend_date) IS NOT NULL
GROUP BY 1, 2, 3
