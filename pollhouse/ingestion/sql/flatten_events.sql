SELECT seq, id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name, coalesce(public, true) AS public, $parsed_created_at AS created_at,
       coalesce(length(nullif(payload, '')), 2)::INT AS payload_size
FROM event_records
WHERE seq IN (SELECT seq FROM $validate_events WHERE verdict = 'valid')
