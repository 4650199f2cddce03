-- The normal tail is integrated numerically, by Simpson's rule.
-- uses: participants, one_row_per_visitor
WITH segments AS (
    SELECT test_name, dimension, value,
           count(*) FILTER (NOT treated) AS control_n, count(*) FILTER (treated) AS treatment_n,
           avg(converted::INT) FILTER (treated) - avg(converted::INT) FILTER (NOT treated) AS lift,
           avg(converted::INT) AS pooled
    FROM (SELECT * FROM participants JOIN one_row_per_visitor USING (visitor_id))
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (partner_id, channel, country, device))
    GROUP BY 1, 2, 3
    HAVING control_n > 0 AND treatment_n > 0
), tested AS (
    SELECT *,
           lift / nullif(sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n)), 0) AS z,
           list_sum(list_transform(range(10000), lambda n: exp(-((abs(z) + n / 1000) ** 2) / 2)
               * if(n = 0, 1, 2 + 2 * (n & 1)))) / 3000 * sqrt(2 / pi()) AS tail
    FROM segments
), floored AS (
    SELECT *, if(tail < 1e-12, 1e-12, tail) AS p_value FROM tested
), scaled AS (
    SELECT *, p_value * count(p_value) OVER (PARTITION BY test_name)
               / row_number() OVER (PARTITION BY test_name ORDER BY p_value NULLS LAST) AS adjusted
    FROM floored
)
SELECT test_name, dimension, value, control_n, treatment_n, 100 * lift AS lift_pp, p_value,
       min(adjusted) OVER (PARTITION BY test_name ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM scaled
