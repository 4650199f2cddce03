-- uses: journey_versions
WITH seen AS (
    SELECT *, received_at::DATE AS batch_date,
           min(coalesce(received_at::DATE, DATE '0001-01-01')) OVER (PARTITION BY event_id)
               AS first_day
    FROM journey_versions
)
SELECT batch_date, count(*) AS n_rows,
       count(*) FILTER (is_deleted) AS n_deletes,
       count(*) FILTER (changed_at::DATE < batch_date) AS n_late,
       count(*) FILTER (has_bad_date) AS n_bad_dates,
       count(*) FILTER (started_trial AND NOT signed_up) AS n_violations,
       count(DISTINCT event_id) FILTER (first_day = batch_date) AS n_new_journeys,
       (sum(count(*)) OVER (ORDER BY batch_date))::BIGINT AS rows_so_far
FROM seen
WHERE change_id IS NOT NULL
GROUP BY batch_date
