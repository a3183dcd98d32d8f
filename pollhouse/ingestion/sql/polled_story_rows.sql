-- The valid stories of every poll as typed rows, and whether their poll fails.
WITH firsts AS (
    SELECT * FROM $polled_story_records
    WHERE id <> 0
    QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY position) = 1
)
SELECT poll_id, fetched_at, position, id AS hn_id, $stripped_title AS title, url,
       coalesce(TRY_CAST(trunc(TRY_CAST(score AS DOUBLE)) AS INT), 0) AS score, by_user AS author,
       coalesce(TRY_CAST(trunc(TRY_CAST(descendants AS DOUBLE)) AS INT), 0) AS comment_count,
       type AS story_type, $parsed_time_posted AS time_posted, TIMESTAMP '2025-04-08' AS ingested_at,
       count(*) FILTER (length(by_user) > 255) OVER (PARTITION BY poll_id) > 0 AS poll_fails
FROM firsts
WHERE $stripped_title <> ''
