-- uses: participants, one_row_per_visitor
WITH strata AS (
    SELECT test_name, count(*) FILTER (NOT treated) AS nc, count(*) FILTER (treated) AS nt,
           avg(converted::INT) FILTER (NOT treated) AS c, avg(converted::INT) FILTER (treated) AS t,
           count(*) / sum(count(*)) OVER (PARTITION BY test_name) AS weight
    FROM participants JOIN one_row_per_visitor USING (visitor_id)
    GROUP BY test_name, channel, device
    HAVING nc > 0 AND nt > 0
)
SELECT test_name, count(*) AS n_strata, sum(nc + nt)::BIGINT AS n_participants,
       100 * (sum(t * nt) / sum(nt) - sum(c * nc) / sum(nc)) AS raw_lift_pp,
       100 * sum(weight * (t - c)) AS adjusted_lift_pp,
       100 * sqrt(sum(weight ** 2 * (c * (1 - c) / nc + t * (1 - t) / nt))) AS std_error_pp
FROM strata
GROUP BY 1
