SELECT actor_login, count(*) AS total_events, count(DISTINCT repo_name) AS repos_touched,
       count(DISTINCT event_type) AS event_types_used, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
FROM $stg_github_events
WHERE actor_login IS NOT NULL
GROUP BY ALL
