-- Each poll's events up to its first unusable page, the first copy of each id.
WITH pages AS (
    SELECT poll_id, page, CASE WHEN json_valid(body) THEN body END::JSON AS body
    FROM (SELECT DISTINCT poll_id, page, body FROM event_pages WHERE page BETWEEN 1 AND 3)
), usable AS (
    SELECT poll_id, page, json_extract(body, '$[*]') AS events
    FROM pages
    WHERE json_type(body) = 'ARRAY' AND json_array_length(body) > 0
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY page) = page
), elements AS (
    SELECT poll_id, page, generate_subscripts(events, 1)::INT AS position, unnest(events) AS event FROM usable
)
SELECT poll_id, event ->> 'id' AS id, page, position, event ->> 'type' AS type,
       TRY_CAST(event ->> '$.actor.id' AS BIGINT) AS actor_id, event ->> '$.actor.login' AS actor_login,
       TRY_CAST(event ->> '$.repo.id' AS BIGINT) AS repo_id, event ->> '$.repo.name' AS repo_name,
       TRY_CAST(event ->> 'public' AS BOOLEAN) AS public, event ->> 'created_at' AS created_at,
       event ->> 'payload' AS payload
FROM elements
WHERE (event ->> 'id') <> ''
QUALIFY row_number() OVER (PARTITION BY poll_id, (event ->> 'id') ORDER BY page, position) = 1
