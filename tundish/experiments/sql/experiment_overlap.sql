-- uses: participants
SELECT this.test_name, other.test_name AS other_test, other.variant AS other_variant,
       count(*) FILTER (NOT this.treated) AS control_n,
       count(*) FILTER (this.treated) AS treatment_n,
       count(*) FILTER (NOT this.treated AND this.converted) AS control_converted,
       count(*) FILTER (this.treated AND this.converted) AS treatment_converted,
       100 * (treatment_converted / nullif(treatment_n, 0)
           - control_converted / nullif(control_n, 0)) AS lift_pp
FROM participants AS this
JOIN participants AS other ON this.visitor_id = other.visitor_id
    AND this.test_name <> other.test_name
GROUP BY 1, 2, 3
