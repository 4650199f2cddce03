-- uses: unique_hits
SELECT hit_id, unique_hits.visitor_id, hit_at, payment_id, amount_cents
FROM unique_hits
LEFT JOIN payments ON payments.visitor_id = unique_hits.visitor_id AND amount_cents > 0
    AND paid_at BETWEEN hit_at - INTERVAL 1 HOUR AND hit_at + INTERVAL 1 HOUR
WHERE hit_type = 'paid'
QUALIFY row_number() OVER (
    PARTITION BY hit_id ORDER BY abs(epoch_us(paid_at) - epoch_us(hit_at)), payment_id) = 1
