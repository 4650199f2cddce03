-- uses: journey_versions
WITH versions AS (
    SELECT event_id, changed_at, if(is_deleted, 'deleted', funnel_stage) AS stage
    FROM journey_versions
    QUALIFY row_number() OVER (PARTITION BY event_id, changed_at ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * FROM versions
    QUALIFY stage IS DISTINCT FROM
        lag(stage) OVER (PARTITION BY event_id ORDER BY changed_at NULLS FIRST)
)
SELECT event_id, row_number() OVER timeline AS period_no, stage,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM openings
WINDOW timeline AS (PARTITION BY event_id ORDER BY changed_at NULLS FIRST)
