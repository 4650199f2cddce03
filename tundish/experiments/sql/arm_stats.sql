SELECT test_name, variant, count(*) AS n_visitors, sum(converted::INT)::BIGINT AS n_converted,
       round(n_converted * 100 / n_visitors, 2) AS conversion_rate
FROM ab_tests
GROUP BY 1, 2
