-- uses: one_row_per_visitor
SELECT partner_id, date_trunc('month', paid_at)::DATE AS month,
       count(DISTINCT visitor_id) FILTER (amount_cents > 0) AS n_payers,
       sum(amount_cents)::BIGINT AS revenue_cents, commission_bps,
       round(sum(amount_cents)::DECIMAL(24, 0) * commission_bps * 0.0001)::BIGINT
           AS commission_cents
FROM (SELECT DISTINCT * FROM payments WHERE visitor_id IS NOT NULL)
LEFT JOIN one_row_per_visitor USING (visitor_id)
LEFT JOIN partners USING (partner_id)
GROUP BY partner_id, month, commission_bps
