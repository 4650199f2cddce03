-- uses: upload_ingest, journeys
WITH claims AS (
    SELECT partner_uploads.partner_id AS sender, upload_ingest.*
    FROM upload_ingest JOIN partner_uploads USING (upload_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sender, event_id ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1
), compared AS (
    SELECT sender, j.event_id IS NOT NULL AS is_known,
           list_transform(list_zip(
               [c.visitor_id, c.partner_id, c.channel, c.country, c.device]
                   || [c.landing_date, c.signup_date, c.trial_date, c.paid_date]::TEXT[]
                   || [c.visited, c.signed_up, c.started_trial, c.converted_paid]::TEXT[],
               [j.visitor_id, j.partner_id, j.channel, j.country, j.device]
                   || [j.landing_date, j.signup_date, j.trial_date, j.paid_date]::TEXT[]
                   || [j.visited, j.signed_up, j.started_trial, j.converted_paid]::TEXT[]),
               lambda pair: pair[1] IS NOT NULL AND pair[1] IS DISTINCT FROM pair[2]) AS differs
    FROM claims AS c LEFT JOIN (SELECT DISTINCT * FROM journeys) AS j ON c.event_id = j.event_id
)
SELECT sender AS partner_id, count(*) AS n_journeys, count(*) FILTER (NOT is_known) AS n_unknown,
       count(*) FILTER (is_known AND list_bool_or(differs[1:5])) AS n_other_origin,
       count(*) FILTER (is_known AND list_bool_or(differs[6:9])) AS n_other_dates,
       count(*) FILTER (is_known AND list_bool_or(differs[10:13])) AS n_other_flags
FROM compared
GROUP BY 1
