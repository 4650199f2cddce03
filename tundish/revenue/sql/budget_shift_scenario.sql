WITH totals AS (
    SELECT partner_id,
           sum(cost_cents) FILTER (channel = 'paid_social')::BIGINT AS social_cost_cents,
           sum(cost_cents) FILTER (channel = 'referral')::BIGINT AS referral_cost_cents,
           count(*) FILTER (converted_paid AND channel = 'paid_social') AS social_paid,
           count(*) FILTER (converted_paid AND channel = 'referral') AS referral_paid
    FROM (
        SELECT DISTINCT * FROM funnel_events
        UNION ALL BY NAME
        SELECT DISTINCT * FROM channel_spend WHERE spend_date <= DATE '2025-12-31'
    )
    GROUP BY 1
)
SELECT *, social_paid / 10 AS payers_lost,
       social_cost_cents / 10 * referral_paid / referral_cost_cents AS payers_gained,
       payers_gained - payers_lost AS net_payers
FROM totals
WHERE social_cost_cents > 0 AND referral_cost_cents > 0
