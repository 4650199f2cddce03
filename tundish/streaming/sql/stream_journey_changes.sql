-- uses: current_versions
SELECT event_id, change_id, is_deleted,
       if(is_deleted, NULL, visitor_id) AS visitor_id, if(is_deleted, NULL, channel) AS channel,
       if(is_deleted, NULL, funnel_stage) AS funnel_stage
FROM current_versions
