-- uses: participants, journey_steps
WITH progress AS (
    SELECT visitor_id, step, bool_or(entered) AS entered, bool_or(passed) AS passed
    FROM journey_steps
    GROUP BY 1, 2
)
SELECT test_name, step,
       count(*) FILTER (entered AND NOT treated) AS control_n,
       count(*) FILTER (entered AND treated) AS treatment_n,
       count(*) FILTER (passed AND NOT treated) * 100 / nullif(control_n, 0) AS control_pct,
       count(*) FILTER (passed AND treated) * 100 / nullif(treatment_n, 0) AS treatment_pct,
       treatment_pct - control_pct AS lift_pp
FROM participants JOIN progress USING (visitor_id)
GROUP BY 1, 2
