SELECT (SELECT count(*) FROM github_events_raw) AS github_events, count(*) AS hn_stories, avg(score) AS hn_avg_score,
       (SELECT count(*) FROM ingestion_log) AS runs
FROM $stg_hn_stories
