WITH RECURSIVE links (here, there) AS (
    SELECT visitor_id, other_visitor_id FROM identity_links
    UNION
    SELECT other_visitor_id, visitor_id FROM identity_links
), reachable (visitor_id, origin) AS (
    SELECT here, here FROM links WHERE here IS NOT NULL
    UNION
    SELECT there, origin FROM reachable JOIN links ON here = visitor_id WHERE origin < there
), named AS (
    SELECT visitor_id, min(origin) AS person_id FROM reachable GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS n_ids FROM named
