-- Every integer of every well-formed ranking, with its place.
WITH rankings AS (
    SELECT poll_id, fetched_at, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS ids
    FROM (SELECT DISTINCT * FROM story_rankings)
), elements AS (
    SELECT poll_id, fetched_at, generate_subscripts(ids, 1)::INT AS position, unnest(ids) AS element FROM rankings
)
SELECT poll_id, fetched_at, position, TRY_CAST(element AS BIGINT) AS item_id
FROM elements
WHERE json_type(element) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(element AS BIGINT) IS NOT NULL
