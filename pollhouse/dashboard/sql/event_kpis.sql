SELECT count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT event_type) AS event_types
FROM github_events_raw
