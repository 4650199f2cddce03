-- uses: current_versions
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted, depth, has_bad_date), change_id
FROM current_versions
WHERE NOT is_deleted
