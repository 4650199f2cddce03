SELECT grouping(partner_id, channel, country, device)::INT AS rolled_up,
       partner_id, channel, country, device,
       count(*) AS visitors, count(DISTINCT visitor_id) AS unique_visitors,
       count(*) FILTER (signed_up) AS signups, count(*) FILTER (started_trial) AS trials,
       count(*) FILTER (converted_paid) AS paid, paid * 100 / visitors AS conversion_pct
FROM funnel_events
GROUP BY CUBE (partner_id, channel, country, device)
HAVING count(*) > 0
