-- The winning version of each journey, erasures included.
-- uses: journey_versions
SELECT * FROM journey_versions
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
