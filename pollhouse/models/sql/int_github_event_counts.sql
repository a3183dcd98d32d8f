SELECT actor_login, created_at::DATE::TIMESTAMP AS event_date, event_type, repo_owner, count(*) AS event_count
FROM $stg_github_events
WHERE actor_login IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
