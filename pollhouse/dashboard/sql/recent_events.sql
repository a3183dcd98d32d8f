SELECT * EXCLUDE (actor_id, repo_id, public)
FROM github_events_raw
ORDER BY created_at DESC NULLS FIRST, event_id
LIMIT 2000
