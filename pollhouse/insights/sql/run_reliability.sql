SELECT pipeline, started_at::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'success' AND records_fetched = 0) AS empty_runs,
       count(*) FILTER (status = 'success') / count(*) AS success_rate,
       sum(records_inserted) FILTER (records_fetched IS NOT NULL)
           / nullif(sum(records_fetched) FILTER (records_inserted IS NOT NULL), 0) AS insert_rate,
       avg(duration_seconds) AS avg_duration_seconds
FROM $stg_ingestion_log
WHERE started_at IS NOT NULL
GROUP BY pipeline, run_day
