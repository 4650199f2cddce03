-- The typed rows of the export, repeats included.
-- uses: journey_versions
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted)
FROM journey_versions
WHERE change_id IS NULL
