SELECT * FROM $conform_raw_table
WHERE length(event_id) <= 64 AND length(event_type) <= 64
  AND coalesce(length(actor_login), 0) <= 255 AND coalesce(length(repo_name), 0) <= 512
