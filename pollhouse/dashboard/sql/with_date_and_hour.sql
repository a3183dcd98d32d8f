SELECT event_id, event_type, actor_login, repo_name, created_at, created_at::DATE AS event_day,
       hour(created_at)::INT AS event_hour
FROM github_events_raw
