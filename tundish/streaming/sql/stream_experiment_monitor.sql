-- uses: arm_counts
SELECT test_name, owner_team, control_n, treatment_n, control_converted, treatment_converted, z,
       CASE WHEN least(control_n, treatment_n) < 100 THEN 'underpowered'
            WHEN z > 1.959964 THEN 'winning' WHEN z < -1.959964 THEN 'harmful'
            ELSE 'undecided' END AS status
FROM arm_counts LEFT JOIN experiments USING (test_name)
