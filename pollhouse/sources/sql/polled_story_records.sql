-- Each poll's first 100 usable items as raw story records.
WITH items AS (
    SELECT poll_id, item_id, CASE WHEN json_valid(body) THEN body END::JSON AS item
    FROM (SELECT DISTINCT * FROM story_items)
)
SELECT poll_id, fetched_at, position, item_id, TRY_CAST(item ->> 'id' AS BIGINT) AS id, item ->> 'type' AS type,
       item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'by' AS by_user, item ->> 'score' AS score,
       item ->> 'descendants' AS descendants,
       TRY_CAST(trunc(TRY_CAST(item ->> 'time' AS DOUBLE)) AS BIGINT) AS unix_time
FROM $ranking_places JOIN items USING (poll_id, item_id)
WHERE position <= 200 AND (item ->> 'type') IN ('story', 'ask', 'show') AND (item ->> 'title') <> ''
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY position) <= 100
