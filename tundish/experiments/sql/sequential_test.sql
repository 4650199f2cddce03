-- The ratio is the density of the lift if there is no effect, over that if effects spread by 0.02.
-- uses: participants, one_row_per_visitor, journeys
WITH outcomes AS (
    SELECT test_name, treated, landing_date + 30 AS day, EXISTS (
        FROM journeys AS paid
        WHERE paid.visitor_id = first.visitor_id AND paid.converted_paid
          AND paid.paid_date BETWEEN first.landing_date AND first.landing_date + 30
    ) AS converted
    FROM participants JOIN one_row_per_visitor AS first USING (visitor_id)
    WHERE landing_date + 30 <= DATE '2025-12-31'
), known AS (
    SELECT DISTINCT test_name, day,
           count(*) FILTER (NOT treated) OVER closed AS control_n,
           count(*) FILTER (treated) OVER closed AS treatment_n,
           count(*) FILTER (NOT treated AND converted) OVER closed AS control_converted,
           count(*) FILTER (treated AND converted) OVER closed AS treatment_converted
    FROM outcomes
    WINDOW closed AS (PARTITION BY test_name ORDER BY day)
), looks AS (
    SELECT *, (control_converted + treatment_converted) / (control_n + treatment_n) AS pooled,
           100 * (treatment_converted / treatment_n - control_converted / control_n) AS lift_pp,
           pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n) AS narrow,
           narrow + 0.02 ** 2 AS wide,
           CASE WHEN control_n >= 100 AND treatment_n >= 100 AND narrow > 0
               THEN sqrt(wide / narrow) * exp((lift_pp / 100) ** 2 / 2 * (1 / wide - 1 / narrow))
           END AS ratio
    FROM known
)
SELECT test_name, count(ratio) AS n_looks, least(min(ratio), 1) AS always_valid_p,
       min(day) FILTER (ratio < 0.05) AS stop_day,
       arg_min(lift_pp, day) FILTER (ratio < 0.05) AS lift_at_stop_pp
FROM looks
GROUP BY 1
