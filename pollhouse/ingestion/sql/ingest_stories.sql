-- A story keeps its oldest row, the stored one if there is one, and takes the figures of its newest.
WITH states AS (
    SELECT * FROM hn_stories_raw
    UNION ALL BY NAME SELECT * FROM $polled_story_rows WHERE NOT poll_fails
)
SELECT hn_id, title, url, first(score) OVER newest AS score, author, first(comment_count) OVER newest AS comment_count,
       story_type, time_posted, first(ingested_at) OVER newest AS ingested_at
FROM states
WINDOW newest AS (PARTITION BY hn_id ORDER BY poll_id DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY hn_id ORDER BY poll_id NULLS FIRST) = 1
