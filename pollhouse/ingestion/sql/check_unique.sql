SELECT table_name, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'event_batch' AS table_name, 'event_id' AS column_name, event_id AS value FROM event_batch
    UNION ALL SELECT 'story_batch', 'hn_id', hn_id::VARCHAR FROM story_batch
    UNION ALL SELECT 'github_repos_raw', 'repo_name', repo_name FROM github_repos_raw
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
