SELECT *, event_date IN (
    SELECT created_at::DATE::TIMESTAMP
    FROM github_events_raw
    WHERE ingested_at >= TIMESTAMP '2025-03-31' AND actor_login IS NOT NULL AND created_at IS NOT NULL
) AS refreshed
FROM $mart_github_summary
