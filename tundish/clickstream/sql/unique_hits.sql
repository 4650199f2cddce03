-- Each hit with a visitor and a time, once.
SELECT DISTINCT * FROM site_hits WHERE visitor_id IS NOT NULL AND hit_at IS NOT NULL
