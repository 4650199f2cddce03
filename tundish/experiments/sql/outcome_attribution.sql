SELECT ab_tests.*, paid IS NOT NULL AS has_journey, paid IS TRUE AS converted_paid,
       (converted <> (paid IS TRUE)) IS TRUE AS disagrees
FROM ab_tests
LEFT JOIN (
    SELECT visitor_id, bool_or(converted_paid IS TRUE) AS paid FROM funnel_events GROUP BY 1
) USING (visitor_id)
