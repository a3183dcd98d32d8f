WITH lags AS (
    SELECT ingested_at::DATE AS load_day, (epoch_us(ingested_at) - epoch_us(created_at)) / 1e6 AS lag
    FROM github_events_raw
    WHERE created_at IS NOT NULL AND ingested_at IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY lag) AS place,
           count(*) OVER (PARTITION BY load_day) AS n
    FROM lags
)
SELECT load_day, count(*) AS events, count(*) FILTER (lag <= 300) AS on_time,
       min(lag) FILTER (2 * place >= n) AS median_lag_seconds,
       min(lag) FILTER (100 * place >= 95 * n) AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM placed
GROUP BY load_day
