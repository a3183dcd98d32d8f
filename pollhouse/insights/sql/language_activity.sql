SELECT events.created_at::DATE AS event_day, language, count(*) AS events,
       count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos
FROM github_events_raw AS events LEFT JOIN $current_repos USING (repo_name)
WHERE events.created_at IS NOT NULL
GROUP BY ALL
