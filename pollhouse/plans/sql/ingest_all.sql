WITH polls AS (
    SELECT 'github_events' AS pipeline, 'github_api' AS source, poll_id FROM event_pages
    UNION SELECT 'hn_stories', 'hackernews_api', poll_id FROM story_rankings
), fetched AS (
    SELECT 'github_events' AS pipeline, poll_id, count(*) AS fetched FROM $scan_event_pages GROUP BY ALL
    UNION ALL SELECT 'hn_stories', poll_id, count(*) FROM $resolve_top_stories GROUP BY ALL
), valid AS (
    SELECT 'github_events' AS pipeline, poll_id, poll_fails,
           poll_id = min(poll_id) OVER (PARTITION BY event_id, poll_fails)
               AND event_id NOT IN (SELECT event_id FROM github_events_raw) AS is_new
    FROM $polled_event_rows
    UNION ALL
    SELECT 'hn_stories', poll_id, poll_fails,
           poll_id = min(poll_id) OVER (PARTITION BY hn_id, poll_fails)
               AND hn_id NOT IN (SELECT hn_id FROM hn_stories_raw)
    FROM $polled_story_rows
), loaded AS (
    SELECT pipeline, poll_id, poll_fails, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS skipped
    FROM valid
    GROUP BY ALL
)
SELECT pipeline, poll_id, source,
       CASE WHEN poll_fails THEN 0 ELSE coalesce(fetched, 0) END::INT AS records_fetched,
       CASE WHEN poll_fails THEN 0 ELSE coalesce(inserted, 0) END::INT AS records_inserted,
       CASE WHEN poll_fails THEN 0 ELSE coalesce(skipped, 0) END::INT AS records_skipped,
       CASE WHEN poll_fails THEN 'failed' ELSE 'success' END AS status,
       error_message
FROM polls
LEFT JOIN fetched USING (pipeline, poll_id)
LEFT JOIN loaded USING (pipeline, poll_id)
LEFT JOIN $poll_errors USING (pipeline, poll_id)
