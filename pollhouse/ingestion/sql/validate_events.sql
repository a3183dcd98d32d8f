WITH reasons AS (
    SELECT seq, batch_id, id,
           CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
                WHEN seq > min(seq) OVER (PARTITION BY batch_id, id) THEN 'repeated_id'
                WHEN type IS NULL OR type = '' THEN 'missing_type' END AS reason
    FROM event_records
)
SELECT seq, batch_id, id,
       CASE WHEN reason IS NULL THEN 'valid' WHEN reason = 'repeated_id' THEN 'duplicate' ELSE 'invalid' END AS verdict,
       reason
FROM reasons
