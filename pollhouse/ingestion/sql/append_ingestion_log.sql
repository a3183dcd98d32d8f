SELECT pipeline, source, records_fetched, records_inserted, records_skipped, status, error_message FROM ingestion_log
UNION ALL
SELECT CASE target WHEN 'hn_stories_raw' THEN 'hn_stories' ELSE 'github_events' END,
       CASE target WHEN 'hn_stories_raw' THEN 'hackernews_api' ELSE 'github_api' END,
       batch_rows::INT, inserted::INT, skipped::INT, 'success', NULL
FROM $load_counts
