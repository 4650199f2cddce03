-- uses: journey_steps
SELECT partner_id, channel, step,
       count(*) FILTER (entered) AS n_entering, count(*) FILTER (passed) AS n_passing,
       least(n_entering * 0.05::DOUBLE, n_entering - n_passing) AS extra_passing,
       if(step = 'trial_to_paid', extra_passing,
           extra_passing * count(*) FILTER (depth = 3) / nullif(n_passing, 0)) AS extra_paid
FROM journey_steps
GROUP BY 1, 2, 3
