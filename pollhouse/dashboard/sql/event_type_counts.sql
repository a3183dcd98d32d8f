SELECT event_type, count(*) AS events FROM github_events_raw WHERE event_type IS NOT NULL GROUP BY ALL
