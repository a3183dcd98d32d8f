SELECT event_id, event_type, actor_id, actor_login, repo_id, repo_name,
       string_split(repo_name, '/')[1] AS repo_owner, string_split(repo_name || '/', '/')[2] AS repo_short_name,
       public, created_at, payload_size, ingested_at
FROM github_events_raw
WHERE event_id IS NOT NULL AND event_type IS NOT NULL
