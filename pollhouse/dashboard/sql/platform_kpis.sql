SELECT total_events AS github_events, unique_actors AS github_actors, unique_repos AS github_repos, stories.*
FROM $event_kpis
POSITIONAL JOIN (
    SELECT count(*) AS hn_stories, avg(score) AS hn_avg_score, avg(comment_count) AS hn_avg_comments
    FROM $stg_hn_stories
) AS stories
