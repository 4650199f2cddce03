-- The normal tail is integrated numerically, by Simpson's rule.
-- uses: arm_counts
WITH tested AS (
    SELECT *, sqrt(c * (1 - c) / control_n + t * (1 - t) / treatment_n) AS error,
           list_sum(list_transform(range(10000), lambda n: exp(-((abs(z) + n / 1000) ** 2) / 2)
               * if(n = 0, 1, 2 + 2 * (n & 1)))) / 3000 * sqrt(2 / pi()) AS tail
    FROM arm_counts
)
SELECT test_name, control_n, treatment_n, 100 * (t - c) AS lift_pp,
       lift_pp - 195.9964 * error AS ci_low_pp, lift_pp + 195.9964 * error AS ci_high_pp,
       z, z * z AS chi_squared, if(tail < 1e-12, 1e-12, tail) AS p_value,
       p_value < 0.05 AS is_significant
FROM tested
