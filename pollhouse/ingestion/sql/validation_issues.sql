SELECT 'github_events' AS source, seq, batch_id,
       CASE reason WHEN 'missing_id' THEN 'Missing event id' ELSE 'Missing event_type for id=' || id END AS message
FROM $validate_events
WHERE verdict = 'invalid'
UNION ALL
SELECT 'hn_stories', seq, batch_id, 'Empty title for id=' || id FROM $validate_stories WHERE reason = 'empty_title'
