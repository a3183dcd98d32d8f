-- The valid events of every poll as typed rows, and whether their poll fails.
SELECT poll_id, id AS event_id, type AS event_type, actor_id, actor_login, repo_id, repo_name,
       coalesce(public, true) AS public, $parsed_created_at AS created_at,
       coalesce(length(nullif(payload, '')), 2)::INT AS payload_size, TIMESTAMP '2025-04-08' AS ingested_at,
       count(*) FILTER (length(id) > 64 OR length(type) > 64 OR length(actor_login) > 255 OR length(repo_name) > 512)
           OVER (PARTITION BY poll_id) > 0 AS poll_fails
FROM $scan_event_pages
WHERE type <> ''
