WITH kept AS (
    SELECT * FROM github_events_raw WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'WatchEvent')
), dated AS (
    SELECT * FROM kept WHERE created_at IS NOT NULL
)
SELECT 'kpi' AS figure, unnest(['total_events', 'unique_actors', 'unique_repos', 'event_types']) AS label,
       unnest([count(*), count(DISTINCT actor_login), count(DISTINCT repo_name), count(DISTINCT event_type)])::DOUBLE
           AS value
FROM kept
UNION ALL SELECT 'type', event_type, count(*) FROM kept GROUP BY event_type
UNION ALL SELECT 'type_share', event_type, count(*) / sum(count(*)) OVER () FROM kept GROUP BY event_type
UNION ALL SELECT 'day', strftime(created_at, '%Y-%m-%d'), count(*) FROM dated GROUP BY ALL
UNION ALL SELECT 'hour', strftime(created_at, '%H'), count(*) FROM dated GROUP BY ALL
UNION ALL SELECT 'day_type', strftime(created_at, '%Y-%m-%d|') || event_type, count(*) FROM dated GROUP BY ALL
UNION ALL (
    SELECT 'actor', actor_login, count(*) FROM kept WHERE actor_login IS NOT NULL
    GROUP BY actor_login ORDER BY count(*) DESC, actor_login LIMIT 15
)
