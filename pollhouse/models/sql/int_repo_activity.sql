SELECT repo_name, repo_owner, repo_short_name, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_contributors, count(DISTINCT event_type) AS event_type_count,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM $stg_github_events
WHERE repo_name IS NOT NULL
GROUP BY ALL
