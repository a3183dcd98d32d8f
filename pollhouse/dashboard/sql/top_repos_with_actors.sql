SELECT repo_name, count(*) AS events, count(DISTINCT actor_login) AS unique_actors
FROM github_events_raw
GROUP BY ALL
ORDER BY events DESC, repo_name NULLS LAST
LIMIT 20
