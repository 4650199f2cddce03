-- uses: upload_lines
WITH cells AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS column_name, unnest(fields) AS value
    FROM upload_lines
    WHERE is_data AND NOT is_malformed
)
SELECT upload_id, position, column_name, count(*) FILTER (value <> '') AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN n_values = count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]{1,18}'))
                THEN 'bigint'
            WHEN n_values = count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?'))
                THEN 'double'
            WHEN n_values = count(*) FILTER (
                lower(value) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))
                THEN 'boolean'
            WHEN n_values = count(TRY_CAST(replace(regexp_extract(value,
                '^ *([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})(?:[ T]|$)', 1), '/', '-') AS DATE))
                THEN 'date'
            ELSE 'string' END AS inferred_type,
       column_name NOT IN (SELECT column_name FROM (DESCRIBE funnel_events)) AS is_extra
FROM cells
GROUP BY 1, 2, 3
