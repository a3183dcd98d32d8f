SELECT seq, event_id, event_type, NULL::BIGINT AS actor_id, actor_login, NULL::BIGINT AS repo_id, repo_name,
       true AS public, created_at, NULL::INT AS payload_size, TIMESTAMP '2025-04-08' AS ingested_at
FROM event_batch
