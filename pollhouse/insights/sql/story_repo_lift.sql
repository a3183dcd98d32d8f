WITH paths AS (
    SELECT hn_id, time_posted, string_split(split_part(split_part(url, '?', 1), '#', 1), '/') AS pieces
    FROM hn_stories_raw
    WHERE time_posted IS NOT NULL AND starts_with(url, 'https://code.example/')
), links AS (
    SELECT hn_id, pieces[4] || '/' || pieces[5] AS repo_name, time_posted
    FROM paths
    WHERE pieces[4] <> '' AND pieces[5] <> ''
)
SELECT hn_id, repo_name, time_posted,
       count(*) FILTER (created_at >= time_posted - INTERVAL 24 HOUR AND created_at < time_posted) AS events_before,
       count(*) FILTER (created_at >= time_posted AND created_at < time_posted + INTERVAL 24 HOUR) AS events_after
FROM links LEFT JOIN github_events_raw USING (repo_name)
GROUP BY hn_id, repo_name, time_posted
