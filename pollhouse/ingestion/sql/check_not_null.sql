WITH events AS (
    SELECT count(*) AS checked_rows, count(COLUMNS(* EXCLUDE seq)) FROM event_batch
), stories AS (
    SELECT count(*) AS checked_rows, count(COLUMNS(* EXCLUDE seq)) FROM story_batch
), counts AS (
    SELECT 'event_batch' AS table_name, *
    FROM events UNPIVOT (filled FOR column_name IN (event_id, event_type, actor_login, repo_name, created_at))
    UNION ALL
    SELECT 'story_batch', *
    FROM stories UNPIVOT (filled FOR column_name IN (hn_id, title, url, score, author, comment_count, story_type))
)
SELECT table_name, column_name, checked_rows, checked_rows - filled AS failures, checked_rows = filled AS passed
FROM counts
