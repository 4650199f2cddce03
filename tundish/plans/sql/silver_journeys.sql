-- uses: journeys
SELECT * EXCLUDE (depth, has_bad_date), '2026-01-01T00:00:00' AS _ingested_at
FROM journeys
