WITH steps AS (
    SELECT *, [score, comment_count] IS DISTINCT FROM
              lag([score, comment_count]) OVER (PARTITION BY hn_id ORDER BY poll_id) AS changed
    FROM $polled_story_rows
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY hn_id ORDER BY poll_id))::INT AS version FROM steps
), versions AS (
    SELECT hn_id, version, score, comment_count, count(*) AS observations, min(poll_id) AS from_poll_id,
           arg_min(fetched_at, poll_id) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY hn_id ORDER BY version) AS valid_to FROM versions
