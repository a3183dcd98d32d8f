SELECT source, batch_id, count(*) AS total,
       count(*) FILTER (verdict = 'valid') AS valid,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'duplicate') AS duplicates_removed
FROM (
    SELECT 'github_events' AS source, batch_id, verdict FROM $validate_events
    UNION ALL SELECT 'hn_stories', batch_id, verdict FROM $validate_stories
)
GROUP BY source, batch_id
