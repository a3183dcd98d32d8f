SELECT repo_owner, count(*) AS events, count(DISTINCT actor_login) AS unique_actors
FROM $stg_github_events
WHERE event_type = 'PullRequestEvent' AND created_at >= TIMESTAMP '2025-02-01'
GROUP BY ALL
