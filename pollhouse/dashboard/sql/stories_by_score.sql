SELECT * EXCLUDE (ingested_at), $link_domain AS domain
FROM hn_stories_raw
ORDER BY score DESC NULLS FIRST, hn_id
LIMIT 500
