-- uses: journey_stage_history
WITH days AS (
    SELECT DISTINCT stage, unnest([valid_from::DATE, valid_to::DATE]) AS day
    FROM journey_stage_history
)
SELECT day, stage,
       count(*) FILTER (valid_from::DATE = day) AS n_entered,
       count(*) FILTER (valid_to::DATE = day) AS n_left,
       count(*) FILTER ((valid_from::DATE > day OR valid_to::DATE <= day) IS NOT TRUE) AS n_journeys
FROM days JOIN journey_stage_history USING (stage)
WHERE day IS NOT NULL
GROUP BY 1, 2
