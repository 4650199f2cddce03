-- uses: participants, one_row_per_visitor
WITH so_far AS (
    SELECT DISTINCT test_name, landing_date AS day,
           count(*) FILTER (NOT treated) OVER entered AS control_n,
           count(*) FILTER (treated) OVER entered AS treatment_n,
           count(*) FILTER (NOT treated AND converted) OVER entered AS control_converted,
           count(*) FILTER (treated AND converted) OVER entered AS treatment_converted
    FROM participants JOIN one_row_per_visitor USING (visitor_id)
    WHERE landing_date IS NOT NULL
    WINDOW entered AS (PARTITION BY test_name ORDER BY landing_date)
), rates AS (
    SELECT *, nullif(control_n, 0) AS nc, nullif(treatment_n, 0) AS nt,
           treatment_converted / nt - control_converted / nc AS lift,
           (control_converted + treatment_converted) / (nc + nt) AS pooled
    FROM so_far
)
SELECT * EXCLUDE (nc, nt, lift, pooled), 100 * lift AS lift_pp,
       lift / nullif(sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt)), 0) AS z
FROM rates
