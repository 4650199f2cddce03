-- uses: arm_counts
SELECT test_name, control_n, treatment_n,
       324.1516 * sqrt(c * (1 - c) * inverse_sizes) AS detectable_lift_pp,
       3.241516 ** 2 * (c * (1 - c) + t * (1 - t)) / nullif(t - c, 0) ** 2 AS needed_per_arm,
       (control_n >= needed_per_arm AND treatment_n >= needed_per_arm) IS TRUE AS is_powered
FROM arm_counts
