SELECT created_at::DATE::TIMESTAMP AS event_date, event_type, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_owner) AS unique_repo_owners
FROM $stg_github_events
WHERE actor_login IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
