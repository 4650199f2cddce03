WITH RECURSIVE invitations AS (
    SELECT * FROM referrals WHERE referrer_id <> visitor_id
), nodes AS (
    SELECT visitor_id, first(referrer_id ORDER BY invited_at, referral_id) AS parent_id
    FROM (SELECT visitor_id FROM invitations UNION SELECT referrer_id FROM invitations)
    LEFT JOIN invitations USING (visitor_id)
    GROUP BY 1
), rooted (visitor_id, root_id, ancestors) AS (
    SELECT visitor_id, visitor_id, []::VARCHAR[] FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT nodes.visitor_id, root_id, list_append(ancestors, parent_id)
    FROM rooted JOIN nodes ON nodes.parent_id = rooted.visitor_id
), below AS (
    SELECT ancestor AS visitor_id, count(*) AS everyone,
           count(*)
               FILTER (descendant IN (SELECT visitor_id FROM funnel_events WHERE converted_paid))
               AS payers
    FROM (SELECT visitor_id AS descendant, unnest(ancestors) AS ancestor FROM rooted)
    GROUP BY 1
)
SELECT visitor_id, parent_id, root_id, len(ancestors) AS depth,
       if(root_id IS NULL, NULL, coalesce(everyone, 0)) AS n_descendants,
       if(root_id IS NULL, NULL, coalesce(payers, 0)) AS n_paying_descendants
FROM nodes LEFT JOIN rooted USING (visitor_id) LEFT JOIN below USING (visitor_id)
