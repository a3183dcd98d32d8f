SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM ingestion_log
WHERE pipeline IS NOT NULL
