-- What the audit log says about each failed poll: its first record that is too long.
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY page, position) AS seq FROM $scan_event_pages
), faults AS (
    SELECT 'github_events' AS pipeline, poll_id, seq,
           CASE WHEN length(id) > 64 THEN 'event_id is over 64' WHEN length(type) > 64 THEN 'event_type is over 64'
                WHEN length(actor_login) > 255 THEN 'actor_login is over 255'
                WHEN length(repo_name) > 512 THEN 'repo_name is over 512' END AS fault
    FROM events
    WHERE type <> ''
    UNION ALL
    SELECT 'hn_stories', poll_id, position, 'author is over 255' FROM $polled_story_rows WHERE length(author) > 255
)
SELECT pipeline, poll_id, arg_min('record ' || seq || ': ' || fault || ' characters', seq) AS error_message
FROM faults
WHERE fault IS NOT NULL
GROUP BY ALL
