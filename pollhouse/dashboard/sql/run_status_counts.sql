SELECT pipeline, status, count(*) AS runs FROM ingestion_log WHERE status IS NOT NULL GROUP BY ALL
