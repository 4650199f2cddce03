-- uses: upload_lines
WITH picked AS (
    SELECT upload_id, line_no, is_malformed,
           list_transform(
               ['event_id', 'visitor_id', 'partner_id', 'channel', 'country', 'device',
                'landing_date', 'signup_date', 'trial_date', 'paid_date',
                'visited', 'signed_up', 'started_trial', 'converted_paid'],
               lambda name: nullif(fields[list_position(header, name)], '')) AS texts
    FROM upload_lines
    WHERE is_data
), judged AS (
    SELECT *, CASE
               WHEN is_malformed THEN 'malformed'
               WHEN list_bool_or(list_transform(texts[11:14], lambda flag: lower(flag) NOT IN
                   ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))) THEN 'bad_flag'
               ELSE 'ok' END AS status
    FROM picked
), typed AS (
    SELECT upload_id, line_no, status, if(status = 'ok', texts, NULL) AS v,
           list_transform(v[7:10], lambda day: TRY_CAST(replace(regexp_extract(day,
               '^ *([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})(?:[ T]|$)', 1), '/', '-') AS DATE)) AS d,
           list_transform(v[11:14], lambda flag: lower(flag) IN ('true', 't', 'yes', 'y', '1')) AS b
    FROM judged
)
SELECT upload_id, line_no, status,
       v[1] AS event_id, v[2] AS visitor_id, v[3] AS partner_id,
       v[4] AS channel, v[5] AS country, v[6] AS device,
       d[1] AS landing_date, d[2] AS signup_date, d[3] AS trial_date, d[4] AS paid_date,
       b[1] AS visited, b[2] AS signed_up, b[3] AS started_trial, b[4] AS converted_paid
FROM typed
