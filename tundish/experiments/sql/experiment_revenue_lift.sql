-- uses: participants
WITH revenue AS (
    SELECT test_name, treated, coalesce(sum(amount_cents), 0) AS cents
    FROM participants LEFT JOIN (SELECT DISTINCT * FROM payments) USING (visitor_id)
    GROUP BY test_name, visitor_id, treated
)
SELECT test_name, count(*) FILTER (NOT treated) AS control_n,
       count(*) FILTER (treated) AS treatment_n,
       avg(cents) FILTER (NOT treated) AS control_mean_cents,
       avg(cents) FILTER (treated) AS treatment_mean_cents,
       treatment_mean_cents - control_mean_cents AS lift_cents,
       sqrt(var_samp(cents) FILTER (NOT treated) / control_n
           + var_samp(cents) FILTER (treated) / treatment_n) AS std_error_cents,
       lift_cents / nullif(std_error_cents, 0) AS t_statistic
FROM revenue
GROUP BY 1
HAVING control_n > 0 AND treatment_n > 0
