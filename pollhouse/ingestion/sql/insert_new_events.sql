SELECT * FROM github_events_raw
UNION ALL
SELECT * EXCLUDE (seq)
FROM $accepted_event_batch ANTI JOIN github_events_raw USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
