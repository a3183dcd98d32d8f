WITH loads AS (
    SELECT 'github_events_raw' AS target, (SELECT count(*) FROM event_batch) AS batch_rows, count(*) AS accepted,
           count(DISTINCT event_id) FILTER (event_id NOT IN (SELECT event_id FROM github_events_raw)) AS inserted
    FROM $accepted_event_batch
    UNION ALL
    SELECT 'hn_stories_raw', (SELECT count(*) FROM story_batch), count(*),
           count(DISTINCT hn_id) FILTER (hn_id NOT IN (SELECT hn_id FROM hn_stories_raw))
    FROM $accepted_story_batch
)
SELECT target, batch_rows, batch_rows - accepted AS refused, inserted, accepted - inserted AS skipped,
       CASE target WHEN 'hn_stories_raw' THEN accepted - inserted ELSE 0 END AS updated
FROM loads
