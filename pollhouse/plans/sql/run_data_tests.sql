WITH tested AS (
    SELECT 'github_events_raw' AS table_name, unnest(['event_id', 'event_type']) AS column_name,
           unnest([event_id, event_type]) AS value
    FROM github_events_raw
    UNION ALL
    SELECT 'hn_stories_raw', unnest(['hn_id', 'title']), unnest([hn_id::VARCHAR, title]) FROM hn_stories_raw
    UNION ALL
    SELECT 'ingestion_log', unnest(['id', 'pipeline', 'status']), unnest([id::VARCHAR, pipeline, status])
    FROM ingestion_log
    UNION ALL
    SELECT 'mart_github_summary', unnest(['event_date', 'event_type', 'total_events']),
           unnest([event_date::VARCHAR, event_type, total_events::VARCHAR])
    FROM $mart_github_summary
    UNION ALL
    SELECT 'mart_hn_top_stories', unnest(['hn_id', 'title']), unnest([hn_id::VARCHAR, title]) FROM $mart_hn_top_stories
    UNION ALL
    SELECT 'mart_combined_activity', 'activity_date', activity_date::VARCHAR FROM $mart_combined_activity
    UNION ALL
    SELECT 'mart_repo_leaderboard', unnest(['repo_name', 'total_events']), unnest([repo_name, total_events::VARCHAR])
    FROM $mart_repo_leaderboard
    UNION ALL
    SELECT 'mart_run_health', unnest(['id', 'pipeline', 'status']), unnest([id::VARCHAR, pipeline, status])
    FROM $mart_run_health
), findings AS (
    SELECT table_name, column_name, 'not_null' AS check_name, 1 AS finding FROM tested WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique', 1
    FROM tested
    GROUP BY table_name, column_name, value
    HAVING count(value) > 1
), declared (table_name, not_null, is_unique) AS (
    VALUES ('github_events_raw', ['event_id', 'event_type'], ['event_id']),
           ('hn_stories_raw', ['hn_id', 'title'], ['hn_id']),
           ('ingestion_log', ['id', 'pipeline', 'status'], ['id']),
           ('mart_github_summary', ['event_date', 'event_type', 'total_events'], []),
           ('mart_hn_top_stories', ['hn_id', 'title'], ['hn_id']),
           ('mart_combined_activity', ['activity_date'], []),
           ('mart_repo_leaderboard', ['repo_name', 'total_events'], ['repo_name']),
           ('mart_run_health', ['id', 'pipeline', 'status'], ['id'])
), tests AS (
    SELECT table_name, unnest(not_null) AS column_name, 'not_null' AS check_name FROM declared
    UNION ALL SELECT table_name, unnest(is_unique), 'unique' FROM declared
)
SELECT table_name, column_name, check_name, count(finding) AS failures, count(finding) = 0 AS passed
FROM tests LEFT JOIN findings USING (table_name, column_name, check_name)
GROUP BY table_name, column_name, check_name
