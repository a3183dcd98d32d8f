WITH events AS (
    SELECT seq, unnest([
        ('event_id', 'not_null', event_id IS NULL),
        ('event_type', 'not_null', event_type IS NULL),
        ('event_id', 'too_long', length(event_id) > 64),
        ('event_type', 'too_long', length(event_type) > 64),
        ('actor_login', 'too_long', length(actor_login) > 255),
        ('repo_name', 'too_long', length(repo_name) > 512),
        ('event_id', 'stored_key', is_stored),
        ('event_id', 'repeated_key', event_id IS NOT NULL AND seq > first_seq)
    ]) AS finding
    FROM (
        SELECT *, min(seq) OVER (PARTITION BY event_id) AS first_seq,
               event_id IN (SELECT event_id FROM github_events_raw) AS is_stored
        FROM event_batch
    )
), stories AS (
    SELECT seq, unnest([
        ('hn_id', 'not_null', hn_id IS NULL),
        ('title', 'not_null', title IS NULL),
        ('author', 'too_long', length(author) > 255),
        ('story_type', 'too_long', length(story_type) > 32),
        ('hn_id', 'stored_key', is_stored),
        ('hn_id', 'repeated_key', hn_id IS NOT NULL AND seq > first_seq)
    ]) AS finding
    FROM (
        SELECT *, min(seq) OVER (PARTITION BY hn_id) AS first_seq,
               hn_id IN (SELECT hn_id FROM hn_stories_raw) AS is_stored
        FROM story_batch
    )
)
SELECT 'github_events_raw' AS target, seq, finding[1] AS column_name, finding[2] AS rule FROM events WHERE finding[3]
UNION ALL SELECT 'hn_stories_raw', seq, finding[1], finding[2] FROM stories WHERE finding[3]
