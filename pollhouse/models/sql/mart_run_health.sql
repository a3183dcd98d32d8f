-- The rate is worked out in whole tenths of a percent, so that halves are exact.
SELECT *, sign(records_inserted) * sign(records_fetched)
          * ((2000 * abs(records_inserted::BIGINT) + abs(records_fetched::BIGINT))
             // (2 * abs(nullif(records_fetched, 0)::BIGINT))) / 10 AS insert_rate_pct
FROM $stg_ingestion_log
ORDER BY started_at DESC NULLS FIRST, id
LIMIT 100
