-- uses: upload_lines, upload_ingest
WITH tallies AS (
    SELECT upload_id, count(status) AS n_lines,
           count(*) FILTER (status = 'malformed') AS n_malformed,
           count(*) FILTER (status = 'bad_flag') AS n_bad_flag
    FROM partner_uploads LEFT JOIN upload_ingest USING (upload_id)
    GROUP BY 1
), files AS (
    SELECT upload_id, partner_id,
           row_number() OVER (
               PARTITION BY partner_id, file_text ORDER BY received_at, upload_id) > 1 AS is_resent,
           14 - len(list_intersect(coalesce(header, []),
               ['event_id', 'visitor_id', 'partner_id', 'channel', 'country', 'device',
                'landing_date', 'signup_date', 'trial_date', 'paid_date',
                'visited', 'signed_up', 'started_trial', 'converted_paid'])) AS n_missing_columns
    FROM partner_uploads
    LEFT JOIN (SELECT * FROM upload_lines WHERE line_no = 1) USING (upload_id)
)
SELECT upload_id, partner_id, n_lines, n_malformed, n_bad_flag, n_missing_columns,
       CASE WHEN n_lines = 0 THEN 'empty'
            WHEN is_resent THEN 'resent'
            WHEN n_missing_columns > 0 THEN 'missing_columns'
            WHEN n_malformed > 0 THEN 'malformed'
            WHEN n_bad_flag > 0 THEN 'bad_flag'
            ELSE 'accepted' END AS verdict
FROM files JOIN tallies USING (upload_id)
