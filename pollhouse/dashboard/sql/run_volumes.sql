WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY started_at DESC NULLS FIRST, id) - 1)::INT AS run FROM ingestion_log
)
SELECT run, unnest(['records_fetched', 'records_inserted']) AS metric,
       unnest([records_fetched, records_inserted]) AS records
FROM numbered
WHERE run < 10
