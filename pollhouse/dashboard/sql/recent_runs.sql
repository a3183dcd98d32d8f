SELECT * FROM ingestion_log ORDER BY started_at DESC NULLS FIRST, id LIMIT 50
