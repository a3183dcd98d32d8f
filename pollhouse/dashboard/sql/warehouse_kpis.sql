SELECT total_events AS github_events, unique_actors AS github_actors, unique_repos AS github_repos, stories.*
FROM $event_kpis
POSITIONAL JOIN (SELECT count(*) AS hn_stories, coalesce(avg(score), 0) AS hn_avg_score FROM hn_stories_raw) AS stories
