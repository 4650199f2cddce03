-- uses: journeys
WITH landed AS (
    SELECT *, date_trunc('month', landing_date)::DATE AS month
    FROM journeys
    WHERE landing_date IS NOT NULL
), rated AS (
    SELECT *, avg((depth = 3)::INT) OVER (PARTITION BY partner_id, month, channel) AS channel_rate,
           count(*) OVER (PARTITION BY partner_id, month, dropped_at) AS leak_size
    FROM landed
), months AS (
    SELECT partner_id, month, count(*) AS visitors, count(*) FILTER (converted_paid) AS paid,
           paid * 100 / visitors AS conversion_pct,
           first(channel ORDER BY channel_rate DESC, channel NULLS LAST) AS best_channel,
           first(dropped_at ORDER BY leak_size DESC, dropped_at) FILTER (depth < 3) AS biggest_leak,
           avg(time_to_signup_days + time_to_trial_days + time_to_paid_days) FILTER (depth = 3)
               AS avg_days_to_pay
    FROM rated
    GROUP BY 1, 2
)
SELECT this.partner_id, this.month, this.visitors, this.paid, this.conversion_pct,
       this.conversion_pct - prior.conversion_pct AS change_pp,
       this.best_channel, this.biggest_leak, this.avg_days_to_pay
FROM months AS this
LEFT JOIN months AS prior
    ON prior.partner_id IS NOT DISTINCT FROM this.partner_id
    AND prior.month + INTERVAL 1 MONTH = this.month
